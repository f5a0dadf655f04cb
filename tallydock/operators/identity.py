"""Entity resolution: match keys by shared contact values, merge chains or fuzzy name matching."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallydock.functions.columns import Field, all_not_null, to_column, columns
from tallydock.operators.graphs import connected_components, resolve_pointer_chains
from tallydock.session import get_shuffle_partitions
from tallydock.skew import Lookup, hot_keys, salted_join
from tallydock.sources.folders import materialize

# Keys that share a name are split into chunks of about this size, so that each pair of chunks can
# be expanded in a separate task.
_MAX_KEYS_PER_CHUNK = 512


def cluster_by_contacts(
    df: DataFrame, key: str, contacts: Sequence[Field]
) -> DataFrame:
    """Cluster keys that are transitively linked by equal non-null values of the same contact field.

    Returns every key with ``cluster_id``, the minimum key in its cluster, and ``cluster_size``.
    Keys that share a value are each linked to the minimum of those keys rather than pairwise.
    """
    valid_df = df.filter(to_column(key).isNotNull())
    join_keys = ["kind", "value"]
    node_contacts = materialize(
        valid_df.select(
            to_column(key).alias("node"),
            F.posexplode(F.array(*columns(contacts))).alias(*join_keys),
        ).filter(F.col("value").isNotNull()),
        "contacts",
    )
    hubs = (
        node_contacts.groupBy(*join_keys)
        .agg(F.min("node").alias("hub"), F.max("node").alias("last"))
        .filter(F.col("hub") != F.col("last"))
    )
    edges = salted_join(
        node_contacts, hubs, join_keys, "inner", hot_keys(node_contacts, join_keys)
    )
    links = connected_components(edges.select("node", "hub"))

    cluster_sizes = links.groupBy("root").agg((F.count("*") + 1).alias("size"))
    non_root_nodes = salted_join(
        links, cluster_sizes, ["root"], "inner", hot_keys(links, ["root"])
    )
    cluster_members = non_root_nodes.unionByName(
        cluster_sizes.withColumn("node", F.col("root"))
    )
    return (
        valid_df.select(to_column(key).alias("node"))
        .distinct()
        .join(cluster_members, "node", "left")
        .select("node", F.coalesce("root", "node"), F.coalesce("size", F.lit(1)))
        .toDF(key, "cluster_id", "cluster_size")
    )


def resolve_merges(df: DataFrame, key: str, merged_into: str) -> DataFrame:
    """Resolve each key's merge chain to ``outcome, final_id, hops``.

    If a key has multiple merge targets, the minimum is used.
    """
    pointers = (
        df.filter(to_column(key).isNotNull())
        .groupBy(to_column(key).alias("node"))
        .agg(F.min(to_column(merged_into)).alias("target"))
    )
    return resolve_pointer_chains(pointers).toDF(key, "outcome", "final_id", "hops")


def remap_merged_keys(df: DataFrame, key: str, resolution: DataFrame) -> DataFrame:
    """Remap ``key`` to its survivor from :func:`resolve_merges`, keeping ``old_<key>``.

    Unknown keys and keys with dangling or cyclic merge chains are left unchanged.
    """
    merged = resolution.filter((F.col("outcome") == "resolved") & (F.col("hops") > 0))
    survivors = Lookup.of(
        merged.select(to_column(key), F.col("final_id").alias("_survivor")), [key]
    )
    remapped = survivors.attach(df).withColumns(
        {key: F.coalesce("_survivor", to_column(key)), f"old_{key}": to_column(key)}
    )
    return remapped.select(*columns([*df.columns, f"old_{key}"]))


def resolve_survivors(df: DataFrame, key: str, merged_into: str) -> DataFrame:
    """Return every key with the ``survivor_id`` ending its merge chain and the number of ``hops``.

    A key with a dangling or cyclic chain is its own survivor.
    """
    grouped = df.filter(to_column(key).isNotNull()).groupBy(
        to_column(key).alias("node")
    )
    chains = resolve_pointer_chains(
        grouped.agg(F.min(to_column(merged_into)).alias("target"))
    )
    is_resolved = F.col("outcome") == "resolved"
    return chains.select(
        F.col("node").alias(key),
        F.when(is_resolved, F.col("final"))
        .otherwise(F.col("node"))
        .alias("survivor_id"),
        F.when(is_resolved, F.col("hops")).otherwise(0).alias("hops"),
    )


def build_master_records(
    df: DataFrame, key: str, attributes: Sequence[str], links: DataFrame
) -> DataFrame:
    """Build one record per survivor in ``links``, with its ``attributes`` and ``n_accounts``.

    Each attribute takes the non-null, non-blank value with the fewest hops to the survivor. Ties
    are broken by the minimum value.
    """

    def pick_nearest_value(name: str) -> Column:
        candidate = F.struct("hops", to_column(name).alias("value"))
        return F.min(F.when(to_column(name).isNotNull(), candidate))["value"].alias(
            name
        )

    non_blank = (
        F.when(F.trim(to_column(name).cast("string")) != "", to_column(name))
        for name in attributes
    )
    values_per_key = (
        df.groupBy(to_column(key)).agg(*map(F.min, non_blank)).toDF(key, *attributes)
    )
    return (
        values_per_key.join(links, key)
        .groupBy(F.col("survivor_id").alias(key))
        .agg(*map(pick_nearest_value, attributes), F.count("*").alias("n_accounts"))
    )


def find_near_duplicates(
    df: DataFrame, key: str, name: Field, block: Field
) -> DataFrame:
    """Find all pairs of keys with the same ``block`` value and names within edit distance 1.

    Returns ``left_key, right_key, distance``. Rows with a missing key, name or block are ignored.
    The cost scales with the input size and the number of matches, not quadratically with block
    size.
    """
    records = df.select(*columns([key, block, name])).toDF("key", "block", "name")
    records = records.filter(all_not_null(records.columns) & (F.col("name") != ""))
    chunks = materialize(_chunk_keys_by_name(records), "names")
    spellings = chunks.select("spelling", "block", "name").distinct()
    self_pairs = spellings.select(
        F.col("spelling").alias("a"), F.col("spelling").alias("b")
    )
    candidates = _generate_one_edit_candidates(spellings).union(self_pairs).distinct()

    def build_join_side(alias: str) -> DataFrame:
        payload = F.struct("block", "name", "keys")
        return chunks.select("spelling", "part", payload).toDF(
            alias, f"{alias}_part", f"_{alias}"
        )

    last_chunk_ids = chunks.groupBy(F.col("spelling").alias("b")).agg(
        F.max("part").alias("last_part")
    )

    a, b = F.col("_a"), F.col("_b")
    # With a threshold, levenshtein is linear in name length and returns -1 above the threshold.
    distance = F.levenshtein(a["name"], b["name"], 1)
    return (
        candidates.join(last_chunk_ids, "b")
        .join(build_join_side("a"), "a")
        # Spread a frequent name's chunks across partitions before pairing each with all the others.
        .repartition(get_shuffle_partitions(df.sparkSession), "a", "a_part")
        .withColumn("b_part", F.explode(F.sequence(F.lit(0).cast("long"), "last_part")))
        .join(build_join_side("b"), ["b", "b_part"])
        .filter((a["block"] == b["block"]) & (distance >= 0))
        .select(a["keys"].alias("a"), b["keys"].alias("b"), distance.alias("distance"))
        .repartition(get_shuffle_partitions(df.sparkSession))
        .withColumn("a", F.explode("a"))
        .withColumn("b", F.explode("b"))
        .filter(
            (F.col("a") < F.col("b"))
            | ((F.col("a") > F.col("b")) & (F.col("distance") > 0))
        )
        .groupBy(
            F.least("a", "b").alias("left_key"), F.greatest("a", "b").alias("right_key")
        )
        .agg(F.min("distance").alias("distance"))
    )


def _chunk_keys_by_name(records: DataFrame) -> DataFrame:
    """Collect ``keys`` into bounded-size arrays per block and name, hashed as ``spelling``."""
    group_cols = ["block", "name"]
    chunk_counts = records.groupBy(*group_cols).agg(
        F.ceil(F.count("*") / _MAX_KEYS_PER_CHUNK).alias("bundles")
    )
    frequent_names = chunk_counts.filter(F.col("bundles") > 1)
    return (
        salted_join(
            records, frequent_names, group_cols, "left", hot_keys(records, group_cols)
        )
        .groupBy(
            *group_cols,
            F.zeroifnull(F.pmod(F.xxhash64("key"), "bundles")).alias("part"),
        )
        .agg(F.collect_set("key").alias("keys"))
        .select(F.xxhash64(*group_cols).alias("spelling"), *group_cols, "part", "keys")
    )


def _generate_one_edit_candidates(spellings: DataFrame) -> DataFrame:
    """Return pairs ``a, b`` of spellings with the same prefix and suffix around one position.

    Each name is split around every character and at every character boundary, and each split is
    hashed into a signature. A substitution matches two signatures of the first kind, and an
    insertion one of each kind. Names that share a signature differ in that character only, so
    apart from hash collisions every candidate is a match.
    """
    name, pos = F.col("name"), F.col("at")
    signature = F.xxhash64(
        "block", pos, F.left(name, pos), F.substr(name, pos + F.col("width") + 1)
    )
    signatures = (
        spellings.withColumn("width", F.explode(F.lit([0, 1])))
        .withColumn(
            "at", F.explode(F.sequence(F.lit(0), F.length(name) - F.col("width")))
        )
        .select(signature.alias("cut"), "spelling")
    )
    matches = signatures.toDF("cut", "a").join(
        signatures.toDF("cut", "b").hint("shuffle_merge"), "cut"
    )
    return matches.filter(F.col("a") < F.col("b")).select("a", "b")
