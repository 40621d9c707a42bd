"""Replace PII and secrets with keyed surrogates, using only built-in Spark functions.

An entity maps to the same surrogate across all documents and spellings, which preserves referential
integrity. Surrogates are unique per entity, differ from the original value and preserve its format.
They also avoid values that occur in the corpus, unless the corpus nearly exhausts the format's
value space.

The mention and surrogate tables are written to the shared checkpoint directory, and the query plan
contains a value derived from the key. Treat both as being as sensitive as the input, or use
``write_pseudonymised``, which deletes those tables afterwards.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    exists,
    explode,
    lit,
    min_by,
    posexplode,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tickertide.llm import persons
from tickertide.llm.pii_detection import (
    PATTERN,
    WIDE_PATTERN,
    is_candidate,
    split_mention,
)
from tickertide.llm.salting import salted_join, salt_bitmask_agg, with_salt
from tickertide.llm.surrogates import (
    generate_surrogate,
    normalise_identity,
    keyed_seed,
    match_mention_format,
)
from tickertide.operators.lookup import Lookup
from tickertide.operators.ranking import with_global_row_number
from tickertide.workspace import materialize_as_table, temporary_scratch

# After this many collisions for an entity, its format is considered saturated.
MAX_RANDOM_ATTEMPTS = 10

_ENTITY = ["kind", "identity"]
_VALUE = ["kind", "surrogate"]


def _extract_mention_parts(df: DataFrame) -> DataFrame:
    """Return one row per mention part, indexed by ``mention`` and ``part`` within its text.

    Texts that may name a person are flagged ``is_wide``, and all of their capitalised words are
    treated as mentions.
    """
    match = col("match")
    wide_matches = regexp_extract_all("text", lit(WIDE_PATTERN), 0)
    mentions = when(col("is_wide"), wide_matches).otherwise(col("found"))
    return (
        df.withColumn("found", regexp_extract_all("text", lit(PATTERN), 0))
        .withColumn("is_wide", exists("found", is_candidate))
        .select("row_id", "is_wide", posexplode(mentions).alias("mention", "match"))
        .withColumn("cue", explode(array(persons.extract_context_cue(match))))
        .select("*", posexplode(split_mention(match)).alias("part", "fields"))
        .select("row_id", "is_wide", "mention", "cue", "part", "fields.*")
        .withColumn("identity", normalise_identity(col("kind"), col("value")))
    )


def _assign_by_cyclic_permutation(
    pending_df: DataFrame, assigned_df: DataFrame, secret_key: str
) -> DataFrame:
    """Assign surrogates within each saturated format using a keyed cyclic permutation.

    Each pending entity contributes its original value, which is not assigned to any other entity
    yet. One already assigned entity of the same format also contributes its surrogate, so a cycle
    can be formed even with a single pending entity. Two entities share a format if the same seed
    generates the same candidate for both.
    """
    kind = col("kind")
    identity = col("identity")
    position = col("place")
    format_key = keyed_seed(
        secret_key,
        kind,
        generate_surrogate(kind, identity, col("gender"), lit(""), MAX_RANDOM_ATTEMPTS),
    )
    self_mapped_df = pending_df.withColumns(
        {"surrogate": identity, "is_waiting": lit(True)}
    )
    same_kind_df = Lookup.measured(pending_df.select(kind).distinct()).join_to(
        assigned_df, "kind", "left_semi"
    )
    pool_df = self_mapped_df.unionByName(
        same_kind_df.withColumn("is_waiting", lit(False))
    )
    pool_df = materialize_as_table(pool_df.withColumn("format", format_key))
    donor = min_by(struct(*pool_df.columns), when(~col("is_waiting"), identity)).alias(
        "one"
    )
    formats_df = pool_df.groupBy("format").agg(
        donor, bool_or("is_waiting").alias("is_crowded")
    )
    donors_df = formats_df.filter("is_crowded").dropna().select("one.*")
    members_df = pool_df.filter("is_waiting").unionByName(donors_df)
    members_df = members_df.withColumn("draw", keyed_seed(secret_key, kind, identity))
    # Assign row numbers to the digests only, so that no raw values are checkpointed.
    positions_df = with_global_row_number(
        members_df.select("format", "draw"), [col("format"), col("draw")]
    )
    members_df = materialize_as_table(
        members_df.join(positions_df.drop("format"), "draw")
    )
    bounds_df = members_df.groupBy("format").agg(
        F.min(position).alias("first"), F.max(position).alias("last")
    )
    cycles_df = Lookup.measured(bounds_df.filter(col("first") < col("last"))).join_to(
        members_df, "format"
    )
    next_position = when(position == col("last"), col("first")).otherwise(position + 1)
    shifted_df = cycles_df.select(*pending_df.columns, next_position.alias("place"))
    return shifted_df.join(members_df.select(position, "surrogate"), "place").drop(
        "place"
    )


def assign_surrogates(
    entities_df: DataFrame, reserved_df: DataFrame, secret_key: str
) -> DataFrame:
    """Add a ``surrogate`` column to distinct rows of ``kind``, ``identity`` and ``gender``.

    Candidates that appear in ``reserved_df`` or are already assigned are rejected. When several
    entities collide on a candidate, the smallest identity gets it and the others retry.
    """
    pending_df = materialize_as_table(entities_df)
    used_values_df = reserved_df.toDF(*_VALUE)
    assigned_df = None
    kind, identity = col("kind"), col("identity")
    for attempt in count():
        seeded_df = pending_df.withColumn(
            "seed", keyed_seed(secret_key, kind, identity, lit(attempt))
        )
        surrogate = generate_surrogate(
            kind, identity, col("gender"), col("seed"), attempt
        )
        candidates_df = materialize_as_table(
            seeded_df.withColumn("surrogate", surrogate).drop("seed")
        )
        accepted_df = materialize_as_table(
            candidates_df.groupBy(*_VALUE)
            .agg(min_by(struct(*candidates_df.columns), "identity").alias("winner"))
            .join(used_values_df, _VALUE, "left_anti")
            .select("winner.*")
        )
        assigned_df = (
            accepted_df if assigned_df is None else assigned_df.unionByName(accepted_df)
        )
        used_values_df = used_values_df.union(accepted_df.select(*_VALUE))
        pending_df = candidates_df.join(accepted_df, _ENTITY, "left_anti").select(
            *entities_df.columns
        )
        if attempt + 1 == MAX_RANDOM_ATTEMPTS:
            permuted_df = materialize_as_table(
                _assign_by_cyclic_permutation(pending_df, assigned_df, secret_key)
            )
            assigned_df = assigned_df.join(
                permuted_df, _ENTITY, "left_anti"
            ).unionByName(permuted_df)
            pending_df = pending_df.join(permuted_df, _ENTITY, "left_anti")
        if pending_df.isEmpty():
            return assigned_df


def _build_segment(
    mention_index: Column, part_index: Column, text: Column, kind: Column
) -> Column:
    """Build a struct for one segment of the rewritten text. Segments sort in document order."""
    fields = {"mention": mention_index, "part": part_index, "text": text, "kind": kind}
    return struct(*(value.alias(name) for name, value in fields.items()))


def _build_replacements(parts_df: DataFrame, secret_key: str) -> DataFrame:
    """Collect the segments of all mentions into ``pieces`` for each text with a replacement."""
    kind = col("kind")
    value = col("value")
    part_keys = ["row_id", "mention", "part"]
    names_df = materialize_as_table(
        persons.find_names(parts_df.filter(kind == "name").distinct())
    )
    pii_df = names_df.unionByName(
        parts_df.filter(kind != "name"), allowMissingColumns=True
    )
    pii_df = with_salt(pii_df, "row_id")
    entities_df = pii_df.groupBy(*_ENTITY).agg(
        salt_bitmask_agg(), *persons.name_attribute_aggs()
    )
    reserved_df = materialize_as_table(parts_df.select(*_ENTITY).dropna().distinct())
    name_kind = when(col("is_given"), "given_name").otherwise("family_name")
    replaced_df = salted_join(
        pii_df, assign_surrogates(entities_df, reserved_df, secret_key), _ENTITY
    ).withColumns(
        {
            "value": match_mention_format(kind, value, col("surrogate")),
            "kind": when(kind == "name", name_kind).otherwise(kind),
        }
    )
    unchanged_df = parts_df.filter(kind.isNull() | (kind == "name")).join(
        names_df, part_keys, "left_anti"
    )
    segment = _build_segment(col("mention"), col("part"), concat("lead", value), kind)
    return (
        replaced_df.unionByName(unchanged_df.drop("kind"), allowMissingColumns=True)
        .groupBy("row_id")
        .agg(collect_set(segment).alias("pieces"), bool_or("is_wide").alias("is_wide"))
        .filter(size(array_compact("pieces.kind")) > 0)
    )


def replace_personal_data(docs_df: DataFrame, secret_key: str) -> DataFrame:
    """Pseudonymise each row, returning ``doc_id``, ``text``, ``n_replaced`` and replaced ``kinds``.

    Detects email and IP addresses; phone, card, account and social security numbers; access and
    private keys; web tokens; passwords, including those in URLs; and person names (see the
    ``persons`` module). All other text is left unchanged.

    The result is deterministic for a given key and corpus. Null texts stay null, and texts and
    values are never truncated. Duplicate rows and rows with a shared or null id are each rewritten
    from their own text. Other columns are ignored, and empty input produces empty output.
    """
    if not secret_key:
        raise ValueError("surrogates need a key")
    row_id = struct("doc_id", xxhash64("text").alias("version"))
    keyed_df = docs_df.select(row_id.alias("row_id"), "text")
    replacements_df = _build_replacements(
        materialize_as_table(_extract_mention_parts(keyed_df)), secret_key
    )
    unmatched_segments = transform(
        split("text", when(col("is_wide"), WIDE_PATTERN).otherwise(PATTERN)),
        lambda text, mention_index: _build_segment(
            mention_index, lit(-1), text, lit(None)
        ),
    )
    rewritten_text = array_join(
        sort_array(concat(unmatched_segments, "pieces"))["text"], ""
    )
    kinds = coalesce(array_compact("pieces.kind"), array())
    return keyed_df.join(replacements_df, "row_id", "left").select(
        "row_id.doc_id",
        when(col("pieces").isNull(), col("text"))
        .otherwise(rewritten_text)
        .alias("text"),
        size(kinds).cast("long").alias("n_replaced"),
        sort_array(array_distinct(kinds)).alias("kinds"),
    )


def write_pseudonymised(
    docs_df: DataFrame, secret_key: str, output_path: str
) -> DataFrame:
    """Write ``replace_personal_data`` output to a new directory and delete the raw-value tables."""
    with temporary_scratch(docs_df.sparkSession):
        return materialize_as_table(
            replace_personal_data(docs_df, secret_key), output_path
        )
