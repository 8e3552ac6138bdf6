"""Sample data for the corpus tests. All texts are synthetic."""

import random
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from fleetwatt.llm.encoding import tokenizer_path
from fleetwatt.sources.tables import literal_table

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "One  TWO\x0bthree",
    "ÉTÉ été\u00a0no break\u2003 wide \u0301mark ΟΔΟΣ İ ß 漢字 🙂",
    "a\nb\na\n\n \n \nb\r\nb\x00",
    "it's 1,234.5% <|endoftext|> done!!",
    "x" * 5000,
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """document row size rank pattern key window words set_id kept quality tree position home range taken _word
    start removed text_hash vector width x encoded kind code error form"""


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(
    seed: int, num_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> str:
    """Generate sentences of random words from a seed."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(num_words)
    )
    return " ".join(word + "." * (index % 12 == 11) for index, word in enumerate(words))


def _with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        dict.fromkeys([*CONFLICTING_COLUMNS.split(), "a.b"], lit("extra"))
    )


def documents(
    spark: SparkSession, rows: Sequence[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Build a DataFrame with extra columns that operators must ignore, even when the names collide with their own."""
    return _with_conflicting_columns(literal_table(spark, schema, rows).coalesce(3))


def pages(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    return documents(spark, rows, "page_id long, url string, html string")


def make_edge_case_documents(first_id: int = 1000) -> list[tuple]:
    """Return rows with edge-case texts, a very long text, null IDs, an ID with two texts and a duplicate row."""
    rows = list(enumerate([*EDGE_CASE_TEXTS, prose(-1, 30_000)], first_id))
    duplicate_row = (first_id + 50, prose(9002, 70))
    return [
        *rows,
        (None, prose(9003, 60)),
        (None, None),
        (first_id + 3, prose(9004, 60)),
        duplicate_row,
        duplicate_row,
    ]


def reference_token_ids(
    tokenizer_name: str, texts: Sequence[str | None]
) -> list[list[int]]:
    """Return the expected token IDs by encoding each full text directly with the tokenizer."""
    tokenizer = Tokenizer.from_file(tokenizer_path(tokenizer_name))
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch(
            [t or "" for t in texts], add_special_tokens=False
        )
    ]


def make_invalid_vectors(dim: int) -> list[list[float | None] | None]:
    """Return vectors that are null, empty, not of dimension ``dim``, or contain null or non-finite values."""
    invalid_values = (None, float("nan"), float("inf"), float("-inf"))
    return [
        None,
        [],
        [0.5] * (dim + 1),
        *([0.5] * (dim - 1) + [value] for value in invalid_values),
    ]


def write_embeddings(spark: SparkSession, output_dir, rows: Sequence[tuple]) -> str:
    embeddings_df = documents(
        spark, rows, "vec_id long, embedding array<float>, label int"
    )
    embeddings_df.write.parquet(f"{output_dir}/embeddings.parquet")
    return str(output_dir)
