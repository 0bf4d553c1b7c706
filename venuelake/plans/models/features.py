"""Train/test split of clubs, shared by the models."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Clubs whose id is divisible by this are held out for testing.
HOLDOUT_DIVISOR = 5


def is_held_out(club_id: Column) -> Column:
    """Return whether a club id belongs to the 20% holdout set."""
    return club_id % HOLDOUT_DIVISOR == 0


def data_role(label_column: str, unlabelled_role: str) -> Column:
    """Assign each club to ``test`` or ``train``, or to ``unlabelled_role`` if ``label_column`` is null."""
    held_out = is_held_out(F.col("location_id"))
    return (
        F.when(F.isnull(label_column), unlabelled_role)
        .when(held_out, "test")
        .otherwise("train")
    )
