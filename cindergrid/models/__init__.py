"""Models that relate fire activity to weather, fitted with Spark ML."""
