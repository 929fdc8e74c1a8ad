"""Entity resolution for catalog entries that may refer to the same brand."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, concat_ws, count, count_distinct

from tillroll.functions.scalars import has_text
from tillroll.operators.components import components_by_shared_key
from tillroll.operators.joins import join_dimension
from tillroll.operators.sizing import with_size_stats

LINKING_COLUMNS = ["barcode", "brand_code"]


def cluster_brand_identities(brands_df: DataFrame) -> DataFrame:
    """Cluster catalog entries into connected components by shared barcode or brand code."""
    keys_df = (
        brands_df.unpivot("brand_id", LINKING_COLUMNS, "kind", "value")
        .filter(has_text("value"))
        .select("brand_id", concat_ws("=", "kind", "value").alias("key"))
    )
    components_df = components_by_shared_key(keys_df, "brand_id", "key").toDF(
        "brand_id", "cluster_id"
    )
    members_df = brands_df.join(components_df, "brand_id", "left").select(
        "brand_id", "name", coalesce("cluster_id", "brand_id").alias("cluster_id")
    )
    clusters_df = members_df.groupBy("cluster_id").agg(
        count("*").alias("cluster_size"), count_distinct("name").alias("name_count")
    )
    return join_dimension(
        members_df, with_size_stats(clusters_df), "cluster_id", spread_by="brand_id"
    ).select("brand_id", "cluster_id", "cluster_size", "name_count")
