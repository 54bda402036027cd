"""Replacing personal data by realistic stand-ins, in built-in functions only.

Mentions are found by patterns, reduced to the distinct entities of the whole corpus, and given keyed stand-ins that
are checked against each other and against the real values. One entity thus reads the same wherever it appears,
and two entities never read the same.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.llm.columns import let, unpack_row
from tillbook.llm.pii_patterns import (
    MENTION_PATTERN,
    NAME_KINDS,
    NAME_CANDIDATE_PATTERN,
)
from tillbook.llm.surrogates import (
    normalize_body,
    generate_surrogate,
    classify_mention,
    split_mention,
    restore_format,
)
from tillbook.operators.frames import exprs, union_all
from tillbook.operators.materialize import (
    broadcast_if_small,
    materialize,
    materialize_with_metrics,
)

_MAX_ATTEMPTS = 64


def pseudonymize_pii(
    docs: DataFrame, key: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """`docs` with stand-ins in their texts, and with `n_entities` and `entity_kinds` in place of any such columns.

    It replaces e-mail and IP addresses, phone, card, social security and bank account numbers, secrets, and the
    names of persons who have a title or a listed given name, or who introduce themselves. Such a name is also
    replaced where it stands alone in the same document. Stand-ins keep the kind, script, case and punctuation, and
    listed given names their gender. Any other name is treated as a surname.

    No stand-in equals another entity's, nor any real value in the corpus; only given names, which come from a
    list, are exchanged among themselves. The same corpus and `key` give the same result. Keep the key secret, and
    with it the job's plans and event logs.

    A text without personal data, a null or empty one included, is returned as it is. Each row is rewritten on its
    own account, even if its id is null or repeated. `docs` is read twice.
    """
    if not key:
        raise ValueError("stand-ins need a secret key")
    rows = docs.select(
        F.struct("*").alias("row"),
        F.col(text_col).cast("string").alias("original"),
        F.xxhash64(id_col).alias("id_hash"),
        F.xxhash64(text_col).alias("text_hash"),
    )
    mentions = materialize(
        rows.select(
            "id_hash",
            "text_hash",
            F.posexplode(_extract_matches(F.col("original"), MENTION_PATTERN)).alias(
                "place", "old"
            ),
        )
        .withColumn("kind", classify_mention(F.col("old")))
        .withColumn("parts", split_mention(F.col("old"), F.col("kind")))
        .withColumn("core", normalize_body(F.col("parts.body"), F.col("kind")))
    )
    stand_ins = broadcast_if_small(
        assign_surrogates(mentions.select("kind", "core").distinct(), key)
    )
    new = F.concat(
        "parts.head",
        restore_format(F.col("parts.body"), F.col("kind"), F.col("stand_in")),
        "parts.tail",
    )
    edits = (
        mentions.join(stand_ins, ["kind", "core"])
        .select(
            "id_hash",
            "text_hash",
            F.struct("place", "kind", "old", new.alias("new")).alias("edit"),
        )
        .groupBy("id_hash", "text_hash")
        .agg(F.expr("sort_array(collect_set(edit)) AS edits"))
    )
    rewritten = rows.join(
        broadcast_if_small(edits), ["id_hash", "text_hash"], "left"
    ).select(
        "row",
        F.when(F.col("edits").isNull(), F.col("original"))
        .otherwise(_apply_edits("original", "edits"))
        .alias(text_col),
        *exprs(
            "bigint(size(coalesce(edits, array()))) AS n_entities",
            "sort_array(array_distinct(coalesce(edits.kind, array()))) AS entity_kinds",
        ),
    )
    return unpack_row(rewritten, "row", text_col, "n_entities", "entity_kinds")


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """Each distinct `kind` and `core` with its `stand_in`.

    A draw is refused if it is a real value or already given away. Of entities that draw the same, the first by
    core keeps it. The others draw again, and after a few attempts in a slightly longer format.
    """
    pending, settled = entities, []
    real = entities.filter("kind != 'given_name' AND core != ''").selectExpr(
        "kind", "core AS stand_in"
    )
    claims = Window.partitionBy("kind", "stand_in").orderBy(
        F.col("core").asc_nulls_first()
    )
    stand_in = generate_surrogate(
        F.col("kind"), F.col("core"), key, F.col("attempt")
    ).alias("stand_in")
    for attempt in range(_MAX_ATTEMPTS):
        drawn = pending.withColumn("attempt", F.lit(attempt)).select(
            "kind", "core", stand_in
        )
        judged = (
            union_all(drawn, real, *[given.drop("core") for given in settled])
            .withColumn("is_free", F.row_number().over(claims) == 1)
            .filter("core IS NOT NULL")
        )
        judged, measured = materialize_with_metrics(
            judged, n_refused="count_if(NOT is_free)"
        )
        settled.append(judged.filter("is_free").drop("is_free"))
        if not measured["n_refused"]:
            return union_all(*settled)
        pending = judged.filter("NOT is_free")
    raise RuntimeError(
        f"{measured['n_refused']} entities found no free stand-in in {_MAX_ATTEMPTS} attempts"
    )


def _extract_matches(text: Column, pattern: str) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def _interleave(gaps: Column, fillings: Column) -> Column:
    return F.array_join(
        F.zip_with(gaps, fillings, lambda gap, filling: F.concat_ws("", gap, filling)),
        "",
    )


def _apply_edits(text: str, edits: str) -> Column:
    """The text with each mention replaced in turn, and with its persons' names replaced between the mentions too."""

    def with_names(names):
        def in_gap(gap):
            words = F.transform(
                _extract_matches(gap, NAME_CANDIDATE_PATTERN),
                lambda word: F.coalesce(names[word], word),
            )
            return F.when(F.size(names) == 0, gap).otherwise(
                _interleave(F.split(gap, NAME_CANDIDATE_PATTERN), words)
            )

        return _interleave(
            F.transform(F.split(text, MENTION_PATTERN), in_gap), F.col(edits)["new"]
        )

    name_edits = F.filter(edits, lambda edit: edit["kind"].isin(*NAME_KINDS))
    pairs = F.array_distinct(
        F.transform(name_edits, lambda edit: F.struct(edit["old"], edit["new"]))
    )
    return let(F.map_from_entries(pairs), with_names)
