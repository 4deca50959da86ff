"""Score document quality by heuristic rules and similarity to trusted text, using only built-in Spark functions.

Similarity is a log-likelihood ratio. A text is tokenized into its words followed by its punctuation runs, so markup
is detected regardless of the word it is attached to. Unigrams and bigrams are hashed into buckets, whose counts
define one multinomial for the trusted documents and one for the raw corpus. A document's score is the mean of
log(p_trusted / p_raw) over its n-grams.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cindergrid.frames import with_pushdown_barrier
from cindergrid.functions.reuse import let
from cindergrid.llm.expressions import pack_passthrough_columns
from cindergrid.workspace import checkpoint

BUCKET_BITS = 15
BUCKETS = 1 << BUCKET_BITS
MIN_WORDS = 20
WINDOW_WORDS = 8
MAX_REPEAT_PERCENT = 30
# Reject a text if its typical n-gram is about 20% less likely under the trusted model than under the raw model.
MIN_SCORE = -0.25

WORD_CHARACTER = r"[^\x20\x09-\x0D]"
OTHER_SPACE = r"[\x09-\x0D]"
SYMBOL, PUNCTUATION = r"[#*$%&|<>]", r"\p{Punct}+"
QUALITY_METRICS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]


def fit_log_ratios(corpus: DataFrame, prior_count: float = 5.0) -> DataFrame:
    """Fit on all n-grams in the corpus ``text`` and return one row with a ``log_ratios`` array of size ``BUCKETS``.

    The trusted multinomial uses the rows marked ``is_trusted``, and the raw multinomial uses all rows. ``prior_count``
    is added to each bucket's observed trusted count and to the count expected from the corpus. This smoothing keeps
    rare buckets near 0. All log ratios are 0 if there is no trusted text.
    """
    is_trusted = F.col("is_trusted").eqNullSafe(True).alias("is_trusted")
    texts = corpus.select(
        F.concat(_words("text"), _extract_punctuation("text")).alias("tokens"),
        is_trusted,
    )
    # With a non-outer explode, Spark would add a filter for empty arrays that tokenizes each text two more times.
    tokens = texts.select(
        "*", F.posexplode_outer("tokens").alias("place", "token")
    ).filter("place IS NOT NULL")
    bigrams = tokens.withColumn(
        "pair",
        _bigram_hash(
            F.xxhash64("token"), F.xxhash64(F.get("tokens", F.col("place") + 1))
        ),
    )
    ngrams = bigrams.select(
        "is_trusted", F.explode(F.array(*_ngram_buckets(F.col("pair")))).alias("bucket")
    )
    all_buckets = corpus.sparkSession.range(BUCKETS, numPartitions=1).select(
        F.lit(None), F.col("id").cast("int")
    )
    counts = (
        ngrams.union(all_buckets)
        .groupBy("bucket")
        .agg(
            F.count_if("is_trusted").alias("trusted"),
            F.count("is_trusted").alias("raw"),
        )
    )
    bucket_stats = counts.agg(
        F.sort_array(F.collect_list(F.struct("bucket", "trusted", "raw"))).alias(
            "buckets"
        ),
        F.try_divide(F.sum("trusted"), F.sum("raw")).alias("share"),
    )

    def log_ratio(bucket: Column) -> Column:
        expected = bucket["raw"] * F.col("share")
        return F.coalesce(
            F.log((bucket["trusted"] + prior_count) / (expected + prior_count)),
            F.lit(0.0),
        )

    return checkpoint(
        bucket_stats.select(F.transform("buckets", log_ratio).alias("log_ratios"))
    )


def score_quality(
    docs: DataFrame, log_ratios: DataFrame, min_score: float = MIN_SCORE
) -> DataFrame:
    """Add ``QUALITY_METRICS``, ``score``, ``base_failed`` and ``kept`` for each full ``text``, without a shuffle.

    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line. ``n_repeat_words`` counts words covered by
    any repeated window of ``WINDOW_WORDS`` words. A text fails the base rules if it is too short or too repetitive.
    It is kept if it passes them and scores at least ``min_score``. Null or empty text has zero metrics and a null
    score, and fails. Rows, including duplicates, are scored independently in O(n log n) for text of any length.
    """
    text = F.col("text")
    words = F.col("words")
    lines = F.col("lines")
    rows = pack_passthrough_columns(
        docs,
        [*QUALITY_METRICS, "score", "base_failed", "kept"],
        text=F.coalesce(text, F.lit("")),
    )
    tokenized = rows.select(
        "row",
        _words(text).alias("words"),
        _extract_punctuation(text).alias("marks"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_CHARACTER)).alias(
            "lines"
        ),
    )
    unigrams = tokenized.withColumn(
        "singles",
        F.transform(F.concat(words, "marks"), lambda token: F.xxhash64(token)),
    )
    bigrams = unigrams.withColumn("pairs", _pairs(F.col("singles")))
    # The barrier lets Spark inline the log ratios where they are used instead of copying them into every row.
    hashed = with_pushdown_barrier(_with_window_hashes(bigrams), "windows").withColumn(
        "log_ratios", log_ratios.scalar()
    )
    metrics = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": F.regexp_count(F.concat_ws("", "marks"), F.lit(SYMBOL)),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(F.col("windows")),
    }
    scored = hashed.select(
        "row",
        *[metric.cast("bigint").alias(name) for name, metric in metrics.items()],
        _mean_log_ratio(F.col("pairs"), F.col("log_ratios")).alias("score"),
    )
    n_words = F.col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    is_accepted = ~base_failed & F.coalesce(F.col("score") >= min_score, F.lit(False))
    result = with_pushdown_barrier(scored, *QUALITY_METRICS, "score")
    return result.select(
        "row.*",
        *QUALITY_METRICS,
        base_failed.alias("base_failed"),
        is_accepted.alias("kept"),
        "score",
    )


def _words(text: Column | str) -> Column:
    """Split text on whitespace. Splitting on one literal character is several times faster than matching each word."""
    return F.array_remove(F.split(F.regexp_replace(text, OTHER_SPACE, " "), " "), "")


def _extract_punctuation(text: Column | str) -> Column:
    return F.regexp_extract_all(text, F.lit(PUNCTUATION), 0)


def _bigram_hash(first: Column, second: Column) -> Column:
    """Combine two token hashes into a bigram hash whose low ``BUCKET_BITS`` bits depend only on the first token."""
    return first.bitwiseXOR(F.shiftleft(second, BUCKET_BITS))


def _ngram_buckets(bigram: Column) -> list[Column]:
    """Return the bucket indices of a bigram's first token and of the bigram itself."""
    return [
        bits.bitwiseAND(BUCKETS - 1).cast("int")
        for bits in (bigram, F.shiftright(bigram, BUCKET_BITS))
    ]


def _pairs(unigrams: Column) -> Column:
    """Return the bigram hash of each token and its successor. The last token is paired with an end-of-text marker."""
    successors = F.slice(
        F.array_append(unigrams, F.xxhash64(F.lit(None).cast("string"))),
        2,
        F.size(unigrams),
    )
    return F.zip_with(unigrams, successors, _bigram_hash)


def _mean_log_ratio(bigrams: Column, log_ratios: Column) -> Column:
    def sum_log_ratios(ratios: Column) -> Column:
        return F.aggregate(
            bigrams,
            F.lit(0.0),
            lambda acc, bigram: sum([ratios[i] for i in _ngram_buckets(bigram)], acc),
        )

    return F.try_divide(let(log_ratios, sum_log_ratios), 2 * F.size(bigrams))


def _with_window_hashes(df: DataFrame) -> DataFrame:
    """Add ``windows``: a 64-bit hash per sliding window of ``WINDOW_WORDS`` (a power of two), doubling from bigrams."""
    result = df.withColumn("windows", F.col("pairs"))
    length = 2
    while length < WINDOW_WORDS:
        n_windows = F.greatest(F.size("words") - (2 * length - 1), F.lit(0))
        halves = F.slice("windows", 1, n_windows), F.slice(
            "windows", length + 1, n_windows
        )
        result = result.withColumn(
            "windows", F.zip_with(*halves, lambda a, b: F.xxhash64(a, b))
        )
        length = 2 * length
    return result


def _count_repeated_words(windows: Column) -> Column:
    """Count the words covered by duplicate windows.

    Sorting makes equal hashes adjacent. Each duplicate window only contributes words up to the start of the next
    one, so overlaps are counted once.
    """

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            return window["hash"].isin(
                F.get(sorted_windows, i - 1)["hash"],
                F.get(sorted_windows, i + 1)["hash"],
            )

        return F.sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered(starts: Column) -> Column:
        word_counts = F.transform(
            starts,
            lambda start, i: F.least(F.get(starts, i + 1) - start, F.lit(WINDOW_WORDS)),
        )
        return F.aggregate(word_counts, F.lit(0), lambda acc, count: acc + count)

    indexed = F.transform(
        windows,
        lambda window, start: F.struct(window.alias("hash"), start.alias("start")),
    )
    has_duplicates = F.size(F.array_distinct(windows)) < F.size(windows)
    return F.when(
        has_duplicates,
        let(let(F.sort_array(indexed), find_duplicate_starts), count_covered),
    ).otherwise(0)
