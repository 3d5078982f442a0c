"""Group near-duplicate documents by their SimHash fingerprints."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeloom.llm.dedup.components import connected_components
from citeloom.llm.simhash.fingerprints import fingerprint
from citeloom.llm.simhash.forest import ForestParams, link_fingerprints
from citeloom.operators.skew import attach
from citeloom.workspace import frees_intermediates, materialize


@frees_intermediates
def group_by_simhash(
    docs: DataFrame,
    params: ForestParams = ForestParams(),
    shingle_words: int = 3,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's ``key``, ``fingerprint``, ``component_id`` (its component's minimum key) and ``kept`` flag.

    Texts are scanned once, without truncation, and never shuffled. Fingerprints are deduplicated before the
    search, so exact duplicates add no search cost. Null texts and texts without words get fingerprint 0, which
    is matched like any other. Rows with duplicate keys are each grouped by their own text. A row with a null key
    can connect other rows but does not supply the component ID, and is kept only if all keys in its component
    are null. No other columns are read or returned, and empty input produces empty output.
    """
    hashed_df = materialize(
        docs.select(
            F.col(key).alias("key"), fingerprint(text, shingle_words).alias("node")
        )
    )
    nodes_df = materialize(
        hashed_df.groupBy("node").agg(F.min("key").alias("first_key"))
    )
    roots_df = connected_components(link_fingerprints(nodes_df.select("node"), params))
    members_df = materialize(
        nodes_df.join(roots_df, "node", "left").withColumn(
            "root", F.coalesce("root", "node")
        )
    )
    component_ids_df = members_df.groupBy("root").agg(
        F.min("first_key").alias("component_id")
    )
    return materialize(
        attach(
            hashed_df,
            attach(members_df, component_ids_df, ["root"]).select(
                "node", "component_id"
            ),
            ["node"],
        ).select(
            F.col("key").alias(key),
            F.col("node").alias("fingerprint"),
            "component_id",
            F.col("component_id").eqNullSafe(F.col("key")).alias("kept"),
        )
    )
