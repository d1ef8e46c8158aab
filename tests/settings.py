"""Spark session settings that force small test inputs through the code paths for large and skewed tables."""

LARGE_INPUT_SETTINGS = {
    "spark.claimflow.smallInputBytes": "0",
    "spark.claimflow.broadcastBytes": "0",
    "spark.claimflow.heavyKeyRows": "4",
}
