"""Size limits, configurable through the Spark session. No limit ever truncates a result."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Limit:
    """An upper bound, measured in ``unit``, on the size of one plan, task or broadcast."""

    setting: str
    default: int
    unit: str

    def value(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.setting, str(self.default)))

    def enforce(self, spark: SparkSession, amount: int) -> None:
        """Raise a ``ValueError`` naming the config key if ``amount`` exceeds the limit."""
        if amount > (maximum := self.value(spark)):
            raise ValueError(
                f"a job can hold at most {maximum:,} {self.unit}; raise {self.setting}"
            )


# Soft limits: exceeding one switches the job to a different execution plan.
BROADCAST_BYTES = Limit(
    "spark.colsieve.broadcastBytes", 64 << 20, "bytes of a broadcast lookup"
)
ROWS_PER_KEY = Limit(
    "spark.colsieve.rowsPerKey", 200_000, "rows of one join key in a task"
)
ROWS_PER_UPSERT_TASK = Limit(
    "spark.colsieve.rowsPerUpsertTask", 1_000_000, "rows in a task"
)

# Hard limits: exceeding one fails the job.
MAX_RECIPE_BYTES = Limit(
    "spark.colsieve.maxRecipeBytes", 256 << 20, "bytes of a model to broadcast"
)
MAX_DENY_TERMS = Limit("spark.colsieve.maxDenyTerms", 100_000, "terms in one deny list")
MAX_LEXICON_TERMS = Limit("spark.colsieve.maxLexiconTerms", 1_000_000, "lexicon terms")
MAX_RECOGNIZERS = Limit("spark.colsieve.maxRecognizers", 2_000, "recognizers")
MAX_RULES = Limit("spark.colsieve.maxRules", 2_000, "rules")
MAX_REQUESTS = Limit("spark.colsieve.maxRequests", 1_000, "scan requests")
MAX_LABELS = Limit("spark.colsieve.maxLabels", 500, "labels")
