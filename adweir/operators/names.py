"""Redact personal names in free text using a directory of known names and context patterns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adweir.functions.detectors import replace_matches
from adweir.operators.lookup import join_lookup
from adweir.session import checkpoint_reliably

NAME_LABEL = "[PERSON_NAME]"

# Titles that precede a name, and surname particles that are not names on their own.
_TITLES = "Mr|Mrs|Ms|Mx|Miss|Dr|Prof|Herr|Frau|Mme|Mlle|Sr|Sra"
_PARTICLES = ("bin", "da", "de", "del", "der", "di", "dos", "la", "le", "van", "von")
# Contact verbs, greetings and sign-offs. Two capitalized words after one are treated as a name.
_CONTEXT_CUES = (
    "ask|asked|call|called|contact|email|met|phone|ping|remind|tell|told"
    "|(?:spoke|talked) (?:to|with)|attn:?|cc:?|dear|hello|hi|regards,|sincerely,|thanks,"
)
# Capitalized words excluded from names: days, company and team terms, and sentence openers.
_NAME_STOPWORDS = (
    "Monday|Tuesday|Wednesday|Thursday|Friday|Saturday|Sunday|Today|Tomorrow|Yesterday"
    "|Agency|Bank|Billing|Company|Corp|Department|Desk|Finance|GmbH|Group|Inc|Legal|Ltd|Marketing"
    "|Media|Office|Operations|Sales|Services|Support|Team"
    "|After|And|Ask|At|But|Call|Contact|Dear|For|From|Hello|Hi|If|In|No|On|Please|Tell|Thanks|The"
    "|Then|To|When|With"
)

_WORD = r"\p{L}[\p{L}\p{M}]*+"
# A whole word that does not start in lowercase and is not part of a label or an email address.
_PROPER_WORD = r"(?<![\p{L}\p{M}_])[\p{Lu}\p{Lt}\p{Lo}][\p{L}\p{M}]*+(?![_@])"
_STOPWORD_OR_TITLE = rf"(?i:{_NAME_STOPWORDS}|{_TITLES})(?![\p{{L}}\p{{M}}])"
_CAPITALIZED = (
    rf"(?<![\p{{L}}\p{{M}}_])(?!{_STOPWORD_OR_TITLE})"
    r"\p{Lu}[\p{L}\p{M}]*+(?:['’-]\p{Lu}[\p{L}\p{M}]*+)*+(?![_@\d])"
)
_INITIAL = r"(?:\p{Lu}\. ?|[dDO]['’])"
# In each pattern, group 1 captures the title or cue and group 2 captures the name.
_CONTEXT_NAME_PATTERNS = (
    rf"(?<!\p{{L}})((?:{_TITLES})\.? )({_INITIAL}*+{_CAPITALIZED}(?: {_CAPITALIZED})?)",
    rf"(?<!\p{{L}})((?i:{_CONTEXT_CUES})\s++)((?:{_INITIAL}++|{_CAPITALIZED} ){_CAPITALIZED})"
    rf"(?! {_STOPWORD_OR_TITLE})",
)
_MENTION = r"(?<![^\s(])@\p{L}[\p{L}\p{M}\d_]*+(?:\.\p{L}[\p{L}\p{M}\d_]*+)*+"
# Consecutive labels are matched as a single name, including the initials and particles between
# them and a capitalized word on either side.
_NAME_PART = rf"{_INITIAL}{{0,3}}\Q{NAME_LABEL}\E"
_NAME_SEPARATOR = f"[ -](?:(?:{'|'.join(_PARTICLES)}) ){{0,2}}"
_FULL_NAME = (
    rf"(?<!\p{{L}})(?:{_CAPITALIZED}{_NAME_SEPARATOR}(?!{_NAME_PART}{_NAME_SEPARATOR}{_NAME_PART}))?"
    rf"{_NAME_PART}(?:(?:{_NAME_SEPARATOR}{_NAME_PART})++(?:-{_CAPITALIZED})?|{_NAME_SEPARATOR}{_CAPITALIZED})?"
)
_NOT_PART_OF_NAME = r'<[^<>]*+>|"[^"]*+"|\([^()]*+\)|(?<!\S)[^\s@]*+@\S*+'


def extract_names_by_context(df: DataFrame, column: str) -> DataFrame:
    """Return a `name` row for each name that follows a title or context cue in `column`.

    Adding these names to a directory lets them be detected in text that has no title or cue.
    """
    matches = (
        F.regexp_extract_all(column, F.lit(pattern), 2)
        for pattern in _CONTEXT_NAME_PATTERNS
    )
    return df.select(F.explode(F.concat(*matches)).alias("name"))


def build_name_directory(people_df: DataFrame, column: str) -> DataFrame:
    """Split names into distinct lowercase `word` rows, excluding nicknames and email addresses."""
    cleaned_name = F.regexp_replace(column, _NOT_PART_OF_NAME, " ")
    words_df = (
        people_df.select(column)
        .distinct()
        .select(F.explode(_extract_words(F.lower(cleaned_name))).alias("word"))
    )
    return words_df.filter(
        (F.length("word") > 1) & ~F.col("word").isin(*_PARTICLES)
    ).distinct()


def redact_names(
    df: DataFrame, key: str, column: str, directory_df: DataFrame
) -> DataFrame:
    """Replace each personal name in `column` with `NAME_LABEL`. `key` must be unique and not null.

    A name is an @mention, a match after a title or a cue such as "call", or a sequence of directory
    words with its initials, particles and an adjacent capitalized word. Lowercase directory words
    are ignored, so "Mark" is redacted but "mark" is not. Words are looked up with a join, so the
    directory can be of any size.
    """
    candidates = F.explode(
        F.array_distinct(_extract_words(F.col(column), _PROPER_WORD))
    )
    words_df = df.select(key, candidates.alias("word")).withColumn(
        "word", F.lower("word")
    )
    # Each set holds words from a single text, so its size is bounded by that text's length.
    matches_df = (
        join_lookup(words_df, checkpoint_reliably(directory_df), ["word"], "left_semi")
        .groupBy(key)
        .agg(F.collect_set("word").alias("_listed"))
    )

    def redact_if_in_directory(word: Column) -> Column:
        return F.when(F.array_contains("_listed", F.lower(word)), NAME_LABEL).otherwise(
            word
        )

    context_redacted = F.regexp_replace(column, _MENTION, NAME_LABEL)
    for pattern in _CONTEXT_NAME_PATTERNS:
        context_redacted = F.regexp_replace(
            context_redacted, pattern, f"$1{NAME_LABEL}"
        )
    text = F.col(column)
    directory_redacted = F.when(F.col("_listed").isNull(), text).otherwise(
        F.regexp_replace(
            replace_matches(text, _PROPER_WORD, redact_if_in_directory),
            _FULL_NAME,
            NAME_LABEL,
        )
    )
    joined_df = join_lookup(
        df.withColumn(column, context_redacted),
        checkpoint_reliably(matches_df),
        [key],
        "left",
    )
    return joined_df.withColumn(column, directory_redacted).select(*df.columns)


def _extract_words(text: Column, pattern: str = _WORD) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), 0)
