"""Track ids that the feature service treats as the same recording."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from trackloom.operators.components import connected_components
from trackloom.operators.skew import skew_join
from trackloom.sources.tables import read_table


def relink_groups(responses: DataFrame) -> DataFrame:
    """Return each requested or returned id in a relink, with its connected component's minimum id and size."""
    edges = responses.selectExpr("track_id", "get(results.id, 0) AS answer_id")
    groups = connected_components(edges, "track_id", "answer_id").selectExpr(
        "node AS id", "component AS group_id"
    )
    group_sizes = groups.groupBy("group_id").agg(expr("count(*) AS group_size"))
    return skew_join(groups, group_sizes, ["group_id"]).select(
        "id", "group_id", "group_size"
    )


def relinked_track_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the track ids that are transitively connected by relinks."""
    return relink_groups(read_table(spark, data_dir, "feature_responses"))
