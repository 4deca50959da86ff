"""Request planning for the detection and weather services."""
