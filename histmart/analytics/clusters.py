"""Entity resolution: cluster business keys by shared email address."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from histmart.functions.emails import usable_address
from histmart.operators.components import connected_components
from histmart.operators.joins import join_lookup
from histmart.sales import PLACEHOLDER_EMAIL
from histmart.sources.staging import Staging


def cluster_by_email(history: DataFrame) -> DataFrame:
    """Return each entity with its cluster's smallest key (``cluster_id``) and size.

    Entities are linked if they ever had the same usable address, and clusters are the connected
    components of that graph. Each entity is linked only to the smallest key with that address,
    so an address shared by n entities produces n edges rather than all pairs.
    """
    keyed_df = history.filter(F.isnotnull("entity_id"))
    address = usable_address("email", [PLACEHOLDER_EMAIL]).alias("address")
    staging = Staging(history.sparkSession)
    emails_df = staging.write(keyed_df.select("entity_id", address).dropna().distinct())
    shared_df = (
        emails_df.groupBy("address")
        .agg(F.min("entity_id").alias("first_holder"), F.count("*").alias("holders"))
        .filter("holders > 1")
    )
    edges_df = join_lookup(emails_df, shared_df, ["address"], "inner").select(
        "entity_id", "first_holder"
    )
    components_df = connected_components(edges_df).toDF("entity_id", "cluster_id")
    staging.discard_all()

    sizes_df = components_df.groupBy("cluster_id").agg(
        (F.count("*") + 1).alias("cluster_size")
    )
    roots_df = sizes_df.withColumn("entity_id", F.col("cluster_id"))
    clusters_df = join_lookup(
        components_df, sizes_df, ["cluster_id"], "inner"
    ).unionByName(roots_df)
    return (
        keyed_df.select("entity_id")
        .distinct()
        .join(clusters_df, "entity_id", "left")
        .select(
            "entity_id",
            F.coalesce("cluster_id", "entity_id").alias("cluster_id"),
            F.coalesce("cluster_size", F.lit(1)).alias("cluster_size"),
        )
    )
