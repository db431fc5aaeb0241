"""Default parameter values shared across jobs."""

from datetime import UTC, datetime

# Jobs never read the system clock, so runs are reproducible. The CLI passes the current hour.
RUN_TIME = datetime(2024, 6, 1, tzinfo=UTC)

# Versions in the `model_weights` table.
CURRENT_MODEL = "31052024_231208"
PREVIOUS_MODEL = "31052024_221147"
FULL_SIZE_MODEL = "01052024_001953"

# A version in the `model_exports` table.
EXPORTED_MODEL = "02032024_221809"

# Implicit rating for each action type.
ACTION_RATINGS = {"dislike": 0, "view": 3, "like": 6, "bookmark": 7, "commit": 10}

# A request is recommended only if its predicted rating is at least MIN_SCORE.
MIN_SCORE = 2.0
PAGE_SIZE = 20

TRAIN_FRACTION = 0.8
SEED = 42

# User-request pairs duplicate long request texts. Zstandard stores each repeat in a few bytes, regardless of length.
PARQUET_CODEC = "zstd"
