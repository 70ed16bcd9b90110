"""Connected components of entities linked through shared keys.

Entities and the keys they carry form a bipartite graph. Keys carried by a
single entity are dropped first (they link nothing), then labels are
propagated: every key takes the smallest label among its entities, every
entity the smallest label among its keys. The rounds stop when no label
changes; each component ends labelled with its smallest entity id. Both
steps are aggregations with map-side partial aggregation, so a key shared by
a third of all entities is reduced per partition before any shuffle, and no
pairs of entities are ever formed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.session import cut_lineage


def connected_components(pairs: DataFrame, entity: str = "entity", key: str = "key") -> DataFrame:
    """entity, component (smallest entity id of its component), for entities
    sharing at least one key with another entity."""
    links = pairs.select(F.col(entity).alias("e"), F.col(key).alias("k")) \
        .where(F.col("e").isNotNull() & F.col("k").isNotNull()).distinct()
    shared = links.groupBy("k").agg(F.min("e").alias("_lo"), F.max("e").alias("_hi")) \
        .where(F.col("_lo") != F.col("_hi")).select("k")
    links = cut_lineage(links.join(shared, "k", "left_semi"))
    labels = cut_lineage(links.select("e").distinct().withColumn("label", F.col("e")))
    while True:
        key_label = links.join(labels, "e").groupBy("k").agg(F.min("label").alias("kl"))
        proposed = links.join(key_label, "k").groupBy("e").agg(F.min("kl").alias("nl"))
        stepped = labels.join(proposed, "e", "left") \
            .select("e", "label", F.least("label", F.coalesce("nl", "label")).alias("_l1"))
        jumped = stepped.join(stepped.select(F.col("e").alias("_l1"), F.col("_l1").alias("_l2")), "_l1", "left")
        updated = cut_lineage(jumped.select(
            "e", F.least("_l1", F.coalesce("_l2", "_l1")).alias("label_new"), "label")
            .select("e", F.col("label_new").alias("label"), (F.col("label_new") < F.col("label")).alias("_changed")))
        labels = updated.select("e", "label")
        if updated.where("_changed").isEmpty():
            break
    return labels.select(F.col("e").alias(entity), F.col("label").alias("component"))
