"""Convert texts to templates by replacing numbers, units and names with typed placeholders."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    btrim,
    col,
    concat,
    lit,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    struct,
    upper,
)

from fleetwatt.llm.corpus import sanitize_text

# Placeholder characters, which cannot occur in a regular token.
NUMBER, UNIT, NAME = "#", "%", "@"

# Scripts written without spaces: Thai, Lao, Myanmar, Khmer, kana and Han. Each letter is a separate token.
UNSPACED_SCRIPT_RANGES = r"\x{E00}-\x{EFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}\x{3040}-\x{30FF}\x{3400}-\x{9FFF}\x{20000}-\x{3FFFF}"

# English number words, and singular units of length, mass, volume, time and currency.
NUMBER_WORDS = "two three four five six seven eight nine ten eleven twelve twenty thirty forty fifty hundred thousand"
UNITS = (
    "mm cm m km inch foot feet ft yard mile meter metre centimeter centimetre kilometer kilometre mph"
    " mg g kg gram kilogram ounce oz pound lb ton ml l liter litre gallon cup"
    " second minute min hour day week month year dollar cent euro yen usd eur percent degree"
)

# English words that are capitalised only because they start a sentence.
SENTENCE_STARTERS = "After An At Each For How If In It On The Then There This What When Where Which Who Why"


def _regex_alternation(words: Sequence[str]) -> str:
    return "|".join(rf"\Q{word}\E" for word in words) or "(?!)"


def is_slot(token: Column) -> Column:
    return token.isin(NUMBER, UNIT, NAME)


@dataclass(frozen=True)
class Lexicon:
    """Word lists for numbers, units (matched only after a number) and sentence starters (never treated as names)."""

    number_words: Sequence[str] = tuple(NUMBER_WORDS.split())
    units: Sequence[str] = tuple(UNITS.split())
    openers: Sequence[str] = tuple(SENTENCE_STARTERS.split())

    def readings(
        self,
        texts_df: DataFrame,
        *passthrough_cols: Column | str,
        caseless_too: bool = False,
    ) -> DataFrame:
        """Tokenize each text into parallel upper-case arrays: the ``shape`` and its source tokens, ``wording``.

        Returns one row per variant, with punctuation dropped. ``reading`` 0 is the literal text and 1 is its
        template, where consecutive capitalised words count as one name. ``caseless_too`` adds the template
        of an all-lower-case or all-upper-case copy, which has no name placeholders.
        """
        letter = rf"[a-z[\p{{L}}\p{{M}}&&[^{UNSPACED_SCRIPT_RANGES}]]]"
        capitalised = rf"(?=\p{{Lu}}\p{{Ll}})(?!(?:{_regex_alternation(self.openers)})(?!{letter})){letter}++"
        token_pattern = rf"{capitalised}(?:[ -]{capitalised})*+|{letter}++|\p{{N}}++(?:[.,]\p{{N}}++)*+|\p{{L}}\p{{M}}*+"
        joined_tokens = array_join(
            regexp_extract_all(sanitize_text(), lit(token_pattern), 0), "\t"
        )
        delimited_df = texts_df.select(
            *passthrough_cols,
            concat(lit("\t"), joined_tokens, lit("\t")).alias("_folded"),
        )

        def split_tokens(text: Column | str) -> Column:
            return split(btrim(upper(text), lit("\t")), "\t")

        def build_variant(shape: Column, wording_col: str) -> Column:
            return struct(shape.alias("shape"), col(wording_col).alias("wording"))

        words = replace(replace("_folded", lit(" "), lit("\t")), lit("-"), lit("\t"))
        template = regexp_replace(
            self._quantities(col("_folded")), rf"\t{capitalised}[^\t]*+", f"\t{NAME}"
        )
        variants = [
            build_variant(col("_words"), "_words"),
            build_variant(split_tokens(template), "_names"),
        ]
        variants += [
            build_variant(split_tokens(self._quantities(words)), "_words")
        ] * caseless_too
        tokenized_df = delimited_df.withColumns(
            {"_words": split_tokens(words), "_names": split_tokens("_folded")}
        )
        exploded_df = tokenized_df.select(
            *delimited_df.columns[:-1],
            posexplode(array(*variants)).alias("reading", "_tokens"),
        )
        return exploded_df.select("*", "_tokens.*").drop("_tokens")

    def _quantities(self, delimited_text: Column) -> Column:
        number_pattern = (
            rf"\t(?:\p{{N}}[^\t]*+|(?i:{_regex_alternation(self.number_words)}))(?=\t)"
        )
        unit_pattern = (
            rf"{NUMBER}\t(?i:(?:{_regex_alternation(self.units)})(?:e?s)?)(?=\t)"
        )
        return regexp_replace(
            regexp_replace(delimited_text, number_pattern, f"\t{NUMBER}"),
            unit_pattern,
            f"{NUMBER}\t{UNIT}",
        )
