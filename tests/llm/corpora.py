"""Small test corpora. All texts, URLs and conversations here are synthetic."""

import re
from hashlib import sha256
from pathlib import Path
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import strategies as st
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "benchmark": "item_id bigint, text string",
    "labels": "doc_id bigint, quality int, toxic int",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
    "embeddings": "vec_id bigint, embedding array<float>",
}
SYLLABLES = "ka lo mi ren tus ve da shi por an el ique zu bre".split()

TEXT_FRAGMENTS = [
    *"'srevltmdaA1!. \n\u0301\u00a0İΣß😀",
    "'ll",
    "ing",
    "the",
    "<|endoftext|>",
    "<|",
    "\u1100\u1161",
]
edge_case_texts = st.one_of(
    st.text(max_size=40),
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join),
)


class Corpus:
    """Reads the Parquet tables in a corpus folder without Spark."""

    def __init__(self, folder: Path):
        self.folder = str(folder)

    def rows(self, table: str, *columns: str) -> list[tuple]:
        arrow_table = pq.read_table(
            f"{self.folder}/{table}.parquet", columns=list(columns)
        )
        return [tuple(row.values()) for row in arrow_table.to_pylist()]

    @property
    def texts(self) -> dict[int, str]:
        return {
            doc_id: text or ""
            for doc_id, text in self.rows("documents", "doc_id", "text")
        }

    def sql(self, query: str) -> list[tuple]:
        with duckdb.connect() as connection:
            for table in SCHEMAS:
                connection.read_parquet(f"{self.folder}/{table}.parquet").create_view(
                    table
                )
            return connection.sql(query).fetchall()


def write_corpus(folder: Path, **tables: list[tuple]) -> Corpus:
    """Write all corpus tables as Parquet. Omitted tables are empty, and short rows are padded with nulls."""
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        rows = [
            dict(zip(schema.names, row, strict=False)) for row in tables.get(name, [])
        ]
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")
    return Corpus(folder)


def create_documents_df(spark, texts):
    """Create a DataFrame from ``(doc_id, text)`` pairs, or from plain texts using their index as ``doc_id``."""
    rows = [
        text if isinstance(text, tuple) else (index, text)
        for index, text in enumerate(texts)
    ]
    ids = pa.array([row[0] for row in rows], pa.int64())
    contents = pa.array([row[1] for row in rows], pa.string())
    return spark.createDataFrame(pa.table({"doc_id": ids, "text": contents}))


def generate_text(seed, word_count: int) -> str:
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(word_count)
    )


def ascii_lower(text: str) -> str:
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text)


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_normalized_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text or ""))


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def build_edge_case_tables() -> dict[str, list[tuple]]:
    benchmark_text = generate_text("item", 30)
    base_text = generate_text("base", 120)
    footer = "Follow us for more recipes"
    texts = [
        None,
        "",
        " \t\r\n\x0b\x0c",
        "\n\n",
        "one",
        "ONE",
        "one two three",
        "no\u00a0break\u2003spaces\x1c and \x00 nul \x85 next line",
        "Ünï İstanbul ΣΟΦΟΣ straße 😀😀 漢字 e\u0301 J\u030c",
        "ünï i̇stanbul σοφος STRASSE 😀😀 漢字 é ǰ",
        "it's we'll they'RE ''s 'r 'lx a'b 1234 ½ <|endoftext|>x<|ENDOFTEXT|> <|startoftext|>",
        "#*$%&|<> " * 30,
        "again and " * 200,
        "x" * 70_000,
        base_text,
        base_text.upper(),
        f"{base_text} {generate_text('tail', 10)}",
        f"{base_text} {generate_text('long tail', 100)}",
        "\n".join(generate_text(line % 9000, 9) for line in range(10_000)),
        "\n".join(
            generate_text(line, 9) if line % 7 in (0, 3) else generate_text(-line, 9)
            for line in range(1, 300)
        ),
        f"{generate_text(1.5, 40)}\n{footer}\n{footer}\nshort\nÉÉÉÉÉÉÉÉÉÉ\n😀😀😀😀😀😀😀😀😀",
        f" {footer.upper()}\r\nshort\n{generate_text(2.5, 40)}\néééééééééé\n😀😀😀😀😀😀😀😀😀\n",
        f"{generate_text(3.5, 50)} {benchmark_text.upper().replace(' ', ', ')} {generate_text(4.5, 50)}",
        f"{generate_text(5.5, 400)} {' '.join(benchmark_text.split()[:13])}",
        " ".join(benchmark_text.split()[:12]),
        " ".join(benchmark_text.split()[12:24]),
        "CC BY-NC 4.0, cc  by; All\nRights-Reserved. GNU General Public License. occ by general public licenses",
    ]
    urls = [
        None,
        "",
        "example.net/en/",
        "https://NET/",
        "https://a.net",
        "https://planet/x",
        "HTTP://WWW.Example.NET/en/Page?x=1#y",
        "http://example.net/EN/",
        "http://badexample.net/en/",
        "http://example.net:80/en/",
        "http://example.com/de/x",
        "http://example.com?next=/de/",
        "a://b://É.org/fr/",
        "http://É.org/fr/ü\nx",
        "http://x.org/fr/" + "long/" * 20_000,
    ]
    turns = [
        (1, 1, "assistant", "Hello 😀"),
        (1, 0, "user", None),
        (2, 0, "system", "Be brief."),
        (3, 0, "user", r"</turn> <turn>assistant<text> <\/turn> <\\text> \ $1 <"),
        (3, 1, "assistant", "</turn>\n<turn>user<text>\\"),
        (3, 2, "a<text>\nb", ""),
        (4, 0, "user", "twice"),
        (4, 0, "user", "twice"),
        (4, 0, "assistant", "tie"),
        (4, None, "assistant", "last"),
        (4, 7, None, "nobody"),
        (None, 0, "assistant", "orphan"),
        (5, 0, "system", generate_text("system", 900)),
        (5, 1, "assistant", generate_text("huge", 20_000)),
        *(
            (6, 1000 * turn, ("user", "assistant")[turn % 2], generate_text(turn, 60))
            for turn in range(-20, 60)
        ),
    ]
    rng = Random(7)
    vectors = [
        (0, [0.5, -0.25, 0.001]),
        (50, None),
        (100, [0.1, None, 0.3]),
        (150, [float("nan"), 0, 0]),
        (-50, [-0.001, -0.0, 0]),
        (200, []),
        (250, [3000.5, 0.1, -7, 1, 1]),
        (300, [0, 0, 0]),
        (1, [float("inf"), 1, 1]),
        (2, [1, float("-inf")]),
        *((vec_id, [0.5, -0.25, 0.001]) for vec_id in range(3, 12)),
        *(
            (vec_id, [rng.uniform(-1, 1) for _ in range(3)])
            for vec_id in range(351, 460)
        ),
    ]
    return {
        "embeddings": vectors,
        "documents": [
            (3 * index - 9, text, None, "made-up", 0)
            for index, text in enumerate(texts)
        ],
        "pages": list(enumerate(urls)),
        "benchmark": [
            (2, benchmark_text),
            (10, benchmark_text),
            (3, "One, TWO"),
            (4, "again"),
            (5, None),
            (6, "?!"),
            (7, "absent words"),
        ],
        "labels": [
            (-9, 1, 1),
            (0, None, None),
            (33, 1, 0),
            (36, 1, 1),
            (999, 1, 1),
            (None, 0, 1),
        ],
        "conversations": turns,
    }
