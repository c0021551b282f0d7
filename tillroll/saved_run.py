"""Load the saved outputs of a completed training run without refitting its models."""

import json

from pyspark.sql import DataFrame, SparkSession

from tillroll.runtime import materialize, create_local_df
from tillroll.sources import files
from tillroll.sources.sinks import CSV_DIALECT

_STORE = (
    "store_id bigint, store_name string, city string, state string, store_type string"
)
_SCHEMAS = {
    "predictions/tomorrow_store_revenue": f"order_date date, {_STORE}, predicted_revenue double",
    "predictions/tomorrow_product_demand": """
        order_date date, product_id bigint, product_name string, category string, predicted_quantity double
    """,
    "reports/category_trends": """
        category string, quantity_last_30d bigint, revenue_last_30d double, quantity_prev_30d bigint,
        revenue_prev_30d double, quantity_growth_pct double, revenue_growth_pct double, trend string
    """,
    "reports/store_performance": f"""
        {_STORE}, revenue double, quantity bigint, orders bigint, customers bigint, avg_order_revenue double,
        performance_label string
    """,
    "reports/customer_segments": """
        customer_id bigint, purchase_frequency bigint, spending double, avg_order_value double,
        total_quantity bigint, city string, state string, membership_type string, recency_days int,
        account_age_days int, segment int
    """,
    "reports/customer_segment_summary": """
        segment int, customers bigint, avg_frequency double, avg_spending double, avg_recency_days double
    """,
}


class UnfinishedRunError(RuntimeError):
    """Raised when a folder's outputs do not all come from a single completed training run."""


class SavedRun:
    """Reader for the output folder of a training run."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder)

    def read(self, output_name: str) -> DataFrame:
        """Read a CSV output and materialize it, so the result is unaffected if a later run overwrites the files."""
        # A null sentinel that never occurs in the data lets the reader distinguish quoted empty strings from nulls.
        reader = self.spark.read.options(
            **CSV_DIALECT, multiLine=True, nullValue="\0null", mode="FAILFAST"
        )
        return materialize(
            reader.csv(
                f"{self.folder}/{output_name}.csv",
                _SCHEMAS[output_name],
                enforceSchema=False,
            )
        )

    def model_scores(self) -> DataFrame:
        """Return ``test_rows`` and ``r2`` for each forecast ``model``."""
        metrics = self._document("metrics")
        test_rows = self._document("models/test_rows")
        rows = [
            (model, count, metrics[model]["r2"]) for model, count in test_rows.items()
        ]
        return create_local_df(
            self.spark, rows, "model string, test_rows bigint, r2 double"
        )

    def check_finished(self) -> None:
        """Raise ``UnfinishedRunError`` if any output is missing or newer than the metrics, which are written last."""
        paths = [
            f"{self.folder}/metrics.json",
            *(f"{self.folder}/{output_name}.csv" for output_name in _SCHEMAS),
        ]
        mtimes = [
            files.get_modification_time(self.spark, path)
            for path in paths
            if files.exists(self.spark, path)
        ]
        if len(mtimes) < len(paths) or mtimes[0] < max(mtimes):
            raise UnfinishedRunError(
                f"The training run in {self.folder} has not finished."
            )

    def _document(self, name: str) -> dict:
        return json.loads(files.read_text(self.spark, f"{self.folder}/{name}.json"))
