"""Detect person names using only Spark SQL.

A single fixed regex matches every *span* of capitalised words, including initials, particles and hyphens. Which spans
are names is learned from the corpus. A title, an introductory phrase or a gazetteer match acts as a *cue* for the
words from there to the end of the span. A cued word is then treated as a name wherever it is capitalised, in any
document, unless it is a *common* word: one that appears in lower case more often than it is cued. A name extends from
the last common word before it to the end of its span, so middle names and second surnames are included.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curvecast.llm.entities import ANY_ENTITY_PATTERN, ENDS
from curvecast.llm.name_lists import (
    FAMILY_NAMES,
    GIVEN_NAMES,
    INTRODUCTIONS,
    NAME_STOPWORDS,
    PARTICLES,
    TITLES,
)
from curvecast.operators.skew import (
    SkewAwareLookup,
    broadcast_if_small,
    count_matching_rows,
)
from curvecast.session import checkpoint


def _regex_alternation(words: str) -> str:
    return f"(?:{words.replace(' ', '|')})"


_SPACE = r"[ \xA0]{1,2}"
_INITIAL = r"\p{Lu}(?:\.[ -]?| )"
_TITLE = rf"(?:{_regex_alternation(' '.join(TITLES.values()))}{ENDS}\.?|{_regex_alternation(' '.join(TITLES.values()).upper())}\.)"
_NAME_CUE = rf"(?:(?iu:{'|'.join(INTRODUCTIONS)}) |(?=\p{{Lu}}){_TITLE}{_SPACE})"
_WORD = rf"(?!{_TITLE}|{ANY_ENTITY_PATTERN})(?:\p{{L}}['’])?\p{{Lu}}[\p{{Lu}}\p{{Ll}}\p{{M}}]++{ENDS}"
_NAME_WORD = rf"(?!(?iu:{_regex_alternation(NAME_STOPWORDS)}){ENDS}){_WORD}"
_NAME_SEPARATOR = rf"(?:-|{_SPACE}(?:{_INITIAL}){{0,4}}(?:{_regex_alternation(PARTICLES)}[ -]){{0,3}})(?=(?:\p{{L}}['’])?\p{{Lu}})"
_CUED_NAME = rf"{_NAME_CUE}++(?:{_INITIAL}){{0,4}}(?:{_regex_alternation(PARTICLES)}[ -]){{0,3}}{_WORD}"

NAME_SPAN_PATTERN = rf"(?:{_CUED_NAME}|(?=\p{{Lu}})(?:\p{{Lu}}\.[ -]?){{0,4}}{_NAME_WORD})(?:{_NAME_SEPARATOR}{_NAME_WORD})*+"

_MENTION_KEY = ["doc_id", "mention"]


def build_name_gazetteer(
    spark: SparkSession, extra_names: DataFrame | None = None
) -> DataFrame:
    """Merge the built-in names and ``extra_names`` into one row per ``value``, with ``listed`` and ``listed_gender``."""
    given_names = [
        (name, "given", gender)
        for (_, gender), names in GIVEN_NAMES.items()
        for name in names.split()
    ]
    entries = ",".join(
        " ".join(entry)
        for entry in [
            *given_names,
            *((n, "family", "either") for n in FAMILY_NAMES.split()),
        ]
    )
    entries_df = spark.range(1, numPartitions=1).select(
        F.explode(F.split(F.lit(entries), ",")).alias("entry")
    )
    names = entries_df.select(
        *(
            F.split("entry", " ")[i].alias(name)
            for i, name in enumerate(["name", "kind", "gender"])
        )
    )
    names = (
        names
        if extra_names is None
        else names.union(
            extra_names.select(*names.columns).filter("kind IN ('given', 'family')")
        )
    )
    gender = F.when(F.min("gender") == F.max("gender"), F.min("gender")).alias(
        "listed_gender"
    )
    return names.groupBy(F.lower("name").alias("value")).agg(
        F.max("kind").alias("listed"), gender
    )


def split_name_spans(spans: DataFrame) -> DataFrame:
    """Explode each span (``whole``) into one row per ``part``, with its original text in ``written``.

    ``kind`` is ``name``, ``initial`` or null. Part 0 holds the title or introductory phrase and may be empty.
    ``gender`` is inferred from the title, if any.
    """
    prefix = F.regexp_extract("whole", f"^{_NAME_CUE}*+", 0)
    with_prefix = spans.select(
        *_MENTION_KEY,
        "whole",
        F.when(_is_compound(), prefix).otherwise("").alias("opening"),
    )
    name = F.substr("whole", F.length("opening") + 1)
    tokens = F.regexp_extract_all(name, F.lit(r"[\p{L}\p{M}'’]++|[^\p{L}\p{M}'’]++"), 0)
    gender = F.when(F.col("opening") == "", None)
    for title_gender in ("female", "male"):
        gender = gender.when(
            F.col("opening").rlike(
                rf"(?iu)(?<!\p{{L}}){_regex_alternation(TITLES[title_gender])}\P{{L}}"
            ),
            title_gender,
        )
    tokenized = with_prefix.select(
        *_MENTION_KEY, "opening", gender.alias("gender"), tokens.alias("pieces")
    )
    parts = tokenized.select(
        *_MENTION_KEY,
        "gender",
        (F.col("opening") != "").alias("is_announced"),
        F.size("pieces").alias("last_part"),
        F.posexplode(F.concat(F.array("opening"), "pieces")).alias("part", "written"),
    )
    has_capital = (F.col("part") > 0) & F.col("written").rlike(r"\p{Lu}")
    kind = F.when(
        has_capital, F.when(F.length("written") == 1, "initial").otherwise("name")
    )
    return parts.withColumns({"kind": kind, "value": F.lower("written")})


def _is_compound() -> Column:
    return F.col("whole").rlike(r"[ \xA0.-]")


def _extract_cued_words(spans: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Return the words of each span from its first ``cue`` onwards.

    A cue is a title or introductory phrase, a gazetteer given name that is not last in the span, or a gazetteer
    surname that is not first.
    """
    words = split_name_spans(spans.filter(_is_compound())).filter("kind = 'name'")
    is_cue = F.expr(
        "is_announced OR listed = 'given' AND part < last_part OR listed = 'family' AND part > 1"
    )
    first_cue = (
        F.min(F.when(is_cue, F.col("part")))
        .over(Window.partitionBy(*_MENTION_KEY))
        .alias("cue")
    )
    with_cue = (
        SkewAwareLookup(gazetteer, "value")
        .attach_to(words, "doc_id")
        .select(*_MENTION_KEY, "part", "value", first_cue)
    )
    return with_cue.filter("part >= cue")


def _classify_name_words(
    texts: DataFrame, parts: DataFrame, cue_counts: DataFrame
) -> DataFrame:
    """Flag each name ``value`` in ``parts`` as a common word (``is_everyday``) or a learned name (``is_learned``)."""
    values = checkpoint(parts.filter("kind = 'name'").select("value").distinct())
    corpus_words = texts.select(F.explode(F.split("text", " ")).alias("value"))
    word_counts = values.join(
        count_matching_rows(corpus_words, values), "value", "left"
    ).join(cue_counts, "value", "left")
    return word_counts.fillna(0).selectExpr(
        "value",
        "count > introductions AS is_everyday",
        "introductions >= greatest(count, 1) AS is_learned",
    )


def extract_name_parts(
    texts: DataFrame, spans: DataFrame, gazetteer: DataFrame
) -> DataFrame:
    """Return the ``split_name_spans`` rows for the ``spans`` in ``texts`` that contain a name.

    ``spans`` should already be materialised. Words before the name have a null ``kind``. ``as_given`` is 1 for a word
    in given-name position, -1 for one in surname position, and 0 for a standalone word.
    """
    cued_words = checkpoint(_extract_cued_words(spans, gazetteer))
    cue_counts = checkpoint(
        cued_words.groupBy("value").agg(F.count("*").alias("introductions"))
    )
    words = (
        split_name_spans(spans).filter("kind = 'name'").select(*_MENTION_KEY, "value")
    )
    candidate_keys = checkpoint(
        SkewAwareLookup(cue_counts, "value")
        .attach_to(words, "doc_id", "inner")[_MENTION_KEY]
        .distinct()
    )
    cues = cued_words.select(*_MENTION_KEY, "cue").distinct()
    parts = checkpoint(
        split_name_spans(
            spans.join(broadcast_if_small(candidate_keys), _MENTION_KEY)
        ).join(cues, _MENTION_KEY, "left")
    )

    classified = SkewAwareLookup(
        checkpoint(_classify_name_words(texts, parts, cue_counts)), "value"
    ).attach_to(parts, "doc_id")
    span_window = Window.partitionBy(*_MENTION_KEY)
    part = F.col("part")
    is_word = F.col("kind") == "name"
    is_confirmed_name = is_word & (F.col("is_learned") | (part >= F.col("cue")))
    is_name_boundary = is_word & F.col("is_everyday") & (part < F.col("first_certain"))
    as_given = F.when(part < F.col("last_part"), 1).when(
        F.col("is_announced") | (part > F.col("stop") + 2), -1
    )
    return (
        classified.withColumn(
            "first_certain", F.min(F.when(is_confirmed_name, part)).over(span_window)
        )
        .filter("first_certain IS NOT NULL")
        .withColumn(
            "stop", F.max(F.when(is_name_boundary, part).otherwise(0)).over(span_window)
        )
        .withColumns(
            {
                "kind": F.when(part > F.col("stop"), F.col("kind")),
                "as_given": as_given.otherwise(0),
            }
        )
    )
