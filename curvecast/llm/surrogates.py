"""Pseudonymize personal data with synthetic surrogates, using only Spark SQL.

The mapping from entities to surrogates is one-to-one across the corpus, and no surrogate collides with a real entity
in it. There are too few initials to avoid such collisions, so each initial is simply mapped to another letter.
"""

import functools
import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curvecast.llm.entities import (
    ANY_ENTITY_PATTERN,
    STARTS,
    normalise_entity,
    split_mention,
)
from curvecast.llm.frames import texts_by_id
from curvecast.llm.lookalikes import generate_surrogate, match_formatting
from curvecast.llm.name_lists import INTRODUCTIONS
from curvecast.llm.names import (
    NAME_SPAN_PATTERN,
    build_name_gazetteer,
    extract_name_parts,
)
from curvecast.operators.skew import SkewAwareLookup, broadcast_if_small
from curvecast.session import checkpoint

# Most words are lowercase and do not start a mention. Rejecting them first avoids trying every pattern on them.
_INTRODUCTION_PATTERN = "|".join(
    sorted({introduction.split()[0] for introduction in INTRODUCTIONS})
)
MENTION_PATTERN = rf"{STARTS}(?:(?!\p{{Ll}}*+[,.]?\s(?![=:]))|(?=(?:{_INTRODUCTION_PATTERN}) ))(?:{ANY_ENTITY_PATTERN}|{NAME_SPAN_PATTERN})"

_ATTEMPTS_PER_RETRY = 12
_ATTEMPTS_PER_FORMAT = 1 + 3 * _ATTEMPTS_PER_RETRY
_ATTEMPTS_PER_NAME_LIST = 9
_PART_COLUMNS = [
    "doc_id",
    "mention",
    "part",
    "written",
    "kind",
    "value",
    "gender",
    "as_given",
]
# Code point ranges covering Latin, accented Latin, Greek and Cyrillic uppercase letters.
_ALPHABETS = (
    range(0x41, 0x5B),
    range(0xC0, 0x250),
    range(0x386, 0x3AC),
    range(0x400, 0x430),
)


def detect_mention_parts(texts: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Return one row per ``doc_id``, PII ``mention`` and ``part``, with its ``written`` text, ``kind`` and ``value``."""
    matches = F.posexplode(
        F.regexp_extract_all("text", F.lit(MENTION_PATTERN), 0)
    ).alias("mention", "whole")
    mentions = checkpoint(
        texts.select("doc_id", matches).withColumn(
            "is_run", ~F.col("whole").rlike(rf"\A{ANY_ENTITY_PATTERN}\z")
        )
    )
    exploded_parts = F.posexplode(split_mention(F.col("whole"))).alias("part", "piece")
    entity_parts = (
        mentions.filter("NOT is_run")
        .select("doc_id", "mention", exploded_parts)
        .select(*_PART_COLUMNS[:3], "piece.*")
    )
    normalised = entity_parts.withColumn(
        "value", normalise_entity(F.col("kind"), F.col("written"))
    )
    return extract_name_parts(texts, mentions.filter("is_run"), gazetteer)[
        _PART_COLUMNS
    ].unionByName(normalised, allowMissingColumns=True)


def extract_entities(parts: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Return each distinct ``kind`` and ``value`` with the ``form`` and ``gender`` required of its surrogate.

    A name missing from the gazetteer is a given name if it appears in that position more often than as a surname. Its
    gender is the majority vote of its titles. Ties resolve to a surname and to either gender, respectively.
    """
    gender_margin = F.count_if(F.col("gender") == "female") - F.count_if(
        F.col("gender") == "male"
    )
    inferred_gender = (
        F.when(gender_margin > 0, "female")
        .when(gender_margin < 0, "male")
        .otherwise("either")
        .alias("titled")
    )
    inferred_form = (
        F.when(F.sum("as_given") > 0, "given").otherwise("family").alias("placed")
    )
    entities = (
        parts.filter("kind <> 'initial'")
        .groupBy("kind", "value")
        .agg(inferred_gender, inferred_form)
    )
    return entities.join(gazetteer, "value", "left").selectExpr(
        "kind",
        "value",
        "if(kind = 'name', coalesce(listed, placed), kind) AS form",
        "if(listed_gender IN ('female', 'male'), listed_gender, titled) AS gender",
    )


def _secret_digest(key: str, purpose: str) -> str:
    return hashlib.sha256(f"{purpose}:{key}".encode()).hexdigest()


def _keyed_hash(key: str, *fields: str) -> Column:
    """Return a keyed hash of ``fields`` using HMAC-style nested SHA-256."""
    inner, outer = (F.lit(_secret_digest(key, pad)) for pad in ("inner", "outer"))
    return F.sha2(F.concat(outer, F.sha2(F.concat_ws(":", inner, *fields), 256)), 256)


def _run_assignment_pass(
    pending: DataFrame, reserved: DataFrame, key: str, attempts: range
) -> DataFrame:
    """Assign each ``pending`` entity the first unreserved ``surrogate`` it wins within ``attempts``, or null."""
    attempts_per_format = F.when(
        F.col("form") == "given", _ATTEMPTS_PER_NAME_LIST
    ).otherwise(_ATTEMPTS_PER_FORMAT)
    slack = F.floor(F.col("attempt") / attempts_per_format).cast("int")
    seeded = pending.withColumn(
        "attempt", F.explode(F.lit(list(attempts)))
    ).withColumns(
        {"seed": _keyed_hash(key, "attempt", "kind", "value"), "slack": slack}
    )
    candidate = generate_surrogate(
        *map(F.col, ("form", "value", "gender", "seed", "slack"))
    ).alias("surrogate")
    candidates = checkpoint(
        seeded.select(F.struct("attempt", "kind", "value").alias("claim"), candidate)
    )
    accepted = (
        candidates.filter("surrogate <> claim.value")
        .groupBy("surrogate")
        .agg(F.min("claim").alias("claim"))
        .join(reserved, "surrogate", "left_anti")
        .groupBy("claim.kind", "claim.value")
        .agg(F.min_by("surrogate", "claim.attempt").alias("surrogate"))
    )
    return checkpoint(pending.join(accepted, ["kind", "value"], "left"))


def assign_surrogates(pending: DataFrame, key: str) -> DataFrame:
    """Assign a unique ``surrogate`` to each entity in the materialized output of :func:`extract_entities`.

    Each entity gets a format-preserving candidate seeded by ``key``. A candidate is rejected if it matches a real
    entity, is already assigned, or is also generated for an entity that sorts earlier. Rejected entities are retried,
    with a slightly longer format after repeated collisions, so the loop terminates even if a format is exhausted.
    """
    reserved = pending.selectExpr("value AS surrogate")
    assigned, attempts = [], range(1)
    while not assigned or pending.count():
        pass_result = _run_assignment_pass(pending, reserved, key, attempts)
        assigned.append(pass_result.filter("surrogate IS NOT NULL").drop("gender"))
        reserved = reserved.union(assigned[-1].select("surrogate"))
        pending = pass_result.filter("surrogate IS NULL").drop("surrogate")
        attempts = range(attempts.stop, attempts.stop + _ATTEMPTS_PER_RETRY)
    return functools.reduce(DataFrame.union, assigned)


def _surrogate_initial(initial: Column, key: str) -> Column:
    """Map an initial to the next letter in a keyed permutation of its alphabet."""
    uppercase_alphabets = (
        filter(str.isupper, map(chr, alphabet)) for alphabet in _ALPHABETS
    )
    cycles = [
        "".join(sorted(letters, key=lambda letter: _secret_digest(key, letter)))
        for letters in uppercase_alphabets
    ]
    return F.translate(
        initial, "".join(cycles), "".join(cycle[1:] + cycle[0] for cycle in cycles)
    )


def _build_replacements(parts: DataFrame, surrogates: DataFrame, key: str) -> DataFrame:
    """Return one row per ``doc_id`` with its ordered ``changes`` (``mention`` index, ``new`` text) and ``kinds``."""
    kind, written = F.col("kind"), F.col("written")
    new_part = F.when(kind.isNull(), written).when(
        kind == "initial", _surrogate_initial(written, key)
    )
    new_part = new_part.otherwise(
        match_formatting(F.col("form"), F.col("surrogate"), written)
    ).alias("new")
    new_mention = F.array_join(
        F.sort_array(F.collect_list(F.struct("part", new_part)))["new"], ""
    ).alias("new")
    joined = (
        SkewAwareLookup(surrogates, "kind", "value")
        .attach_to(parts, "doc_id")
        .repartition("doc_id")
    )
    mentions = joined.groupBy("doc_id", "mention").agg(
        new_mention, F.collect_set("form").alias("kinds")
    )
    return mentions.groupBy("doc_id").agg(
        F.sort_array(F.collect_list(F.struct("mention", "new"))).alias("changes"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_set("kinds")))).alias(
            "kinds"
        ),
    )


def _apply_replacements(key: str) -> Column:
    """Apply ``changes`` to ``text``, splitting around mentions on a keyed delimiter that will not occur by accident."""
    delimiter = f"\x00{_secret_digest(key, 'mark')[:16]}"
    segments = F.split(
        F.regexp_replace("text", MENTION_PATTERN, f"{delimiter}$0{delimiter}"),
        delimiter,
    )

    def left_pad_with_nulls(change: Column, index: Column) -> Column:
        first_unchanged = F.coalesce(
            2 * F.get("changes", index - 1)["mention"] + 2, F.lit(0)
        )
        padding = F.array_repeat(
            F.lit(None).cast("string"), 2 * change["mention"] + 1 - first_unchanged
        )
        return F.concat(padding, F.array(change["new"]))

    new_segments = F.flatten(F.transform("changes", left_pad_with_nulls))
    return F.array_join(
        F.zip_with(new_segments, segments, lambda new, old: F.coalesce(new, old)), ""
    )


def replace_personal_data(
    docs: DataFrame, key: str, known_names: DataFrame | None = None
) -> DataFrame:
    """Return each ``doc_id`` with its pseudonymized ``text``, the mention count ``n_replaced`` and their ``kinds``.

    Detects e-mail, IP, MAC and English street addresses; card, European bank account, phone and social security
    numbers; access tokens, private keys and passwords; and names introduced anywhere in the corpus (see
    :mod:`curvecast.llm.names`). ``known_names``, a table of any size with ``name``, ``kind`` (``given`` or ``family``)
    and ``gender``, extends the built-in lists. The result is deterministic for a given ``key`` and corpus. Anyone with
    the key, or with the query plans, which contain values derived from it, can test guesses of the original values.

    All other text is preserved, regardless of length; null text becomes an empty string. A name with equally many
    female and male titles gets a surrogate for either gender. Empty input returns no rows. Rows with a null id are
    dropped, and duplicate ids are deduplicated by keeping the maximum text. Extra columns are ignored, regardless of
    their names.
    """
    texts = texts_by_id(docs)
    gazetteer = checkpoint(build_name_gazetteer(docs.sparkSession, known_names))
    parts = checkpoint(detect_mention_parts(texts, gazetteer))
    replacements = checkpoint(
        _build_replacements(
            parts,
            assign_surrogates(checkpoint(extract_entities(parts, gazetteer)), key),
            key,
        )
    )
    return texts.join(broadcast_if_small(replacements), "doc_id", "left").select(
        "doc_id",
        F.when(F.col("changes").isNull(), F.col("text"))
        .otherwise(_apply_replacements(key))
        .alias("text"),
        F.coalesce(F.array_size("changes"), F.lit(0)).alias("n_replaced"),
        F.concat_ws(",", "kinds").alias("kinds"),
    )
