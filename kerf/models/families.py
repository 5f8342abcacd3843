"""Group interchangeable machines into families based on the programs they share."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerf.distributed.components import label_components
from kerf.distributed.scratch import materialize
from kerf.distributed.skew import lookup_join
from kerf.schema import MACHINE


def machine_families(cycles: DataFrame, share_denominator: int = 5) -> DataFrame:
    """Group machines into connected components, linking two if both cut the same program regularly.

    A program is regular if it makes up at least 1 / `share_denominator` of a machine's production
    cycles. The graph has programs as nodes and fewer than `share_denominator` edges per machine,
    which avoids generating machine pairs even when the whole fleet cuts the same program.
    """
    program_counts = cycles.groupBy(*MACHINE, "program").count()
    is_regular = F.col("count") * share_denominator >= F.sum("count").over(
        Window.partitionBy(*MACHINE)
    )
    machines = materialize(
        program_counts.withColumn("regular", F.when(is_regular, F.col("program")))
        .groupBy(*MACHINE)
        .agg(
            F.collect_list("regular").alias("programs"), F.min("regular").alias("node")
        )
    )
    edges = machines.select(F.col("node").alias("a"), F.explode("programs").alias("b"))
    members = materialize(label_components(machines, edges))

    representative = F.min(F.struct("machine", "site_id"))
    families = (
        members.filter(F.isnotnull("node"))
        .groupBy("node")
        .agg(
            representative["site_id"].alias("family_site_id"),
            representative["machine"].alias("family_machine"),
            F.count("*").alias("family_size"),
            F.count_distinct("site_id").alias("family_sites"),
        )
    )
    singleton_defaults = {
        "family_site_id": F.col("site_id"),
        "family_machine": F.col("machine"),
        "family_size": F.lit(1),
        "family_sites": F.lit(1),
    }
    return lookup_join(members, materialize(families), ["node"], "left").select(
        *MACHINE,
        F.size("programs").cast("long").alias("regular_programs"),
        *(
            F.coalesce(name, default).alias(name)
            for name, default in singleton_defaults.items()
        ),
    )
