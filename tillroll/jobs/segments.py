"""Customer segmentation.

If ``models_dir`` is given, jobs skip training and score customers with the model saved there by an earlier run.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll import publishing
from tillroll.models import audiences, segmentation
from tillroll.models.segmentation import FeatureSpace, Segmentation, SegmentModel
from tillroll.plans import headlines
from tillroll.plans.customers import clustering_profiles
from tillroll.plans.quality import normalize_null_tokens
from tillroll.plans.sales import order_sales
from tillroll.runtime import resolve_output_folder
from tillroll.saved_run import SavedRun
from tillroll.sources.delivery import Delivery
from tillroll.sources.sinks import write_table

NEW_CUSTOMER_DAYS = 30


def customer_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each customer's clustering input: six standardized numeric features and three one-hot indices."""
    profiles = _build_profiles(spark, data_dir)
    return FeatureSpace.fit(profiles).matrix(profiles)


def customer_segments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    clear_null_tokens: bool = False,
    models_dir: str | None = None,
) -> DataFrame:
    """Cluster all customers by behavior, membership and location; write their segments and the model.

    With ``clear_null_tokens``, tokens such as "N/A" are treated as null, as is the membership value "None".
    """
    profiles = _build_profiles(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    if clear_null_tokens:
        profiles = normalize_null_tokens(profiles)
    if models_dir:
        return publishing.customer_segments(
            SegmentModel.load(spark, models_dir).assign(profiles), folder
        )
    search_result = Segmentation.fit(profiles)
    publishing.segmentation_model(search_result, folder)
    return publishing.customer_segments(search_result.model.assign(profiles), folder)


def segment_migration(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, *, run_dir: str
) -> DataFrame:
    """Score newer data with an earlier run's model, and write each customer's previous and current segment.

    ``run_dir`` is the output folder of ``full_training_run`` or of ``customer_segments``.
    """
    current_segments = SegmentModel.load(
        spark, publishing.models_folder(run_dir)
    ).assign(_build_profiles(spark, data_dir))
    transitions = segmentation.migration(
        SavedRun(spark, run_dir).read("reports/customer_segments"), current_segments
    )
    return write_table(
        transitions, resolve_output_folder(spark, output_dir), "segment_migration"
    )


def customer_segment_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    models_dir: str | None = None,
) -> DataFrame:
    """Write each segment's size and its mean frequency, spending and recency."""
    return publishing.segment_summary(
        _build_segment_summary(spark, data_dir, models_dir),
        resolve_output_folder(spark, output_dir),
    )


def loyal_vs_occasional(
    spark: SparkSession, data_dir: str, models_dir: str | None = None
) -> DataFrame:
    """Compare the segment with the highest purchase frequency to all other customers by size, spending and recency."""
    return headlines.audiences(_build_segment_summary(spark, data_dir, models_dir))


def segment_count_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate cluster counts from 2 to 6, and identify the one with the best silhouette score."""
    return Segmentation.fit(_build_profiles(spark, data_dir)).candidates


def segment_new_customers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    models_dir: str | None = None,
) -> DataFrame:
    """Assign the last 30 days' sign-ups to segments, using a saved model fitted on all other customers."""
    profiles = _build_profiles(spark, data_dir)
    is_new = F.coalesce(
        F.datediff("as_of", "signup_date") < NEW_CUSTOMER_DAYS, F.lit(False)
    )
    if not models_dir:
        models_dir = publishing.models_folder(
            f"{resolve_output_folder(spark, output_dir)}/established_customers"
        )
        Segmentation.fit(profiles.filter(~is_new)).model.save(models_dir)
    assignments = SegmentModel.load(spark, models_dir).assign(profiles.filter(is_new))
    return assignments.select(
        "customer_id", "purchase_frequency", "spending", "segment", "distance"
    )


def membership_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each membership tier's silhouette score on behavioral features, the metric also used for segments."""
    return segmentation.tier_silhouettes(_build_profiles(spark, data_dir))


def two_audience_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each customer as loyal or occasional, using k-means with deterministic initialization."""
    return audiences.assign_audiences(_build_profiles(spark, data_dir))


def _build_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    source = Delivery(spark, data_dir)
    return clustering_profiles(
        order_sales(source.lines, source.orders), source.customers
    )


def _build_segment_summary(
    spark: SparkSession, data_dir: str, models_dir: str | None
) -> DataFrame:
    profiles = _build_profiles(spark, data_dir)
    model = (
        SegmentModel.load(spark, models_dir)
        if models_dir
        else Segmentation.fit(profiles).model
    )
    return segmentation.segment_summary(model.assign(profiles))
