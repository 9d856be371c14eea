"""Small test corpora. All text is synthetic, and some of it is deliberately low-quality or corrupted."""

from pathlib import Path
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tarmac.catalog import build_duckdb_sql

CORPUS_SCHEMAS = {
    "documents": {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    },
    "labels": {"doc_id": "int64", "quality": "int32", "toxic": "int32"},
    "pages": {"page_id": "int64", "url": "string", "html": "string"},
}

# Extra input columns whose names collide with the operators' intermediate or output columns.
CONFLICTING_COLUMNS = """bucket cell chance collapsed copy count decoded digest entry fields group kept key leaf n_bytes
    n_tokens n_words node original others outcome probability rank row row_key run runs selected shard size slot spans
    token_ids token_offsets topic total variant""".split()


def generate_text(seed: int, n_words: int) -> str:
    rng = Random(seed)
    syllables = [
        "an",
        "ble",
        "ción",
        "der",
        "é",
        "ing",
        "ku",
        "lo",
        "ñe",
        "or",
        "st",
        "the",
        "über",
        "vi",
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    rng, words = Random(seed), text.split(" ")
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{seed}"
    return " ".join(words)


def edge_case_documents() -> list[tuple]:
    """Return edge-case document rows.

    Covers nulls in every column; empty, blank and long texts; exact and near duplicates; and duplicate IDs and rows.
    """
    base_text = generate_text(1, 300)
    passage = generate_text(2, 60)
    long_text = generate_text(3, 9000)
    texts = [
        *(
            None,
            "",
            " ",
            "\n\t \r",
            "one",
            "ONE",
            "one two three four",
            "Été ÉTÉ\N{NO-BREAK SPACE}été\x00 😀😀 中文",
        ),
        *(
            base_text,
            base_text,
            base_text.replace(" ", " \n\t"),
            f" {base_text}",
            base_text.upper(),
        ),
        *(apply_random_edits(base_text, 1, 2), apply_random_edits(base_text, 2, 9)),
        *(
            f"{generate_text(seed, 40)}\n{passage}\n{generate_text(-seed, 30)}"
            for seed in range(10, 14)
        ),
        *(
            long_text,
            f"{long_text}.",
            apply_random_edits(long_text, 3, 50),
            "a" * 40_000,
            "la " * 4000,
            f"{passage}\n \n \n{passage}\n#<b>|",
        ),
        "It's we'LL 'tis they're  <s> <|endoftext|> x▁y 1½ ''s\n\n",
    ]
    languages = ["en", "de", None]
    sources = [None, "a", "b", "b"]
    rows = [
        (7 * i - 20, text, languages[i % 3], sources[i % 4])
        for i, text in enumerate(texts)
    ]
    rows += [
        rows[8],
        rows[8],
        (rows[9][0], generate_text(4, 50), "en", "a"),
        (2**62, base_text, None, None),
    ]
    rows += [
        (None, base_text, "en", "a"),
        (None, generate_text(5, 50), "en", "a"),
        (None, None, None, None),
    ]
    return [(*row, row[1] and len(row[1]) or None) for row in rows]


def edge_case_pages() -> list[tuple]:
    """Return edge-case pages as tuples of ``page_id``, ``url``, ``html`` and the expected extracted text."""
    first = generate_text(1, 60)
    second = generate_text(2, 40)
    boilerplate = generate_text(3, 30)
    menu = "<ul><li><a href=/a>Home</a><li><a href=/b>News</a></ul>"
    paragraphs = [generate_text(seed, 12) for seed in range(3000)]
    cases = [
        (None, ""),
        ("", ""),
        ("<script>var a = '<p>no</p>'</script><![unknown]><!-- <p>no -->", ""),
        (f"<nav>{menu}</nav><div class=ad>{boilerplate}</div><article></article>", ""),
        (
            "<article><h1>A &amp; B</h1><p><b>x\n  <i>y</i>z<br><p>&#233;&lt;&nbsp;1</article>",
            "A & B\nx yz\né< 1",
        ),
        (
            f"<header>{menu}</header><div id=cookieNotice>{boilerplate}</div><div class=with-sidebar><main><article>"
            f"<header><h1>Title</h1></header><p>{first}<div class=advert>{boilerplate}</div><p hidden>no</p><p>{second}</p>"
            f"<form><label>Mail</label><input></form><section id=comments><article><p>{boilerplate}</p></article></section>"
            f"</article></main><aside>{boilerplate}</aside></div><footer>{boilerplate}</footer>",
            f"Title\n{first}\n{second}",
        ),
        (
            f"<div>{menu}</div><div><h1>Title</h1><p>{first}<p>Yes.<p>{second}</div><div>© x</div>",
            f"Title\n{first}\nYes.\n{second}",
        ),
        (f"<article>{'<div>' * 3000}{first}", first),
        (
            f"<nav>{menu}</nav><article><p>{'<p>'.join(paragraphs)}</article>",
            "\n".join(paragraphs),
        ),
    ]
    rows = [
        (i or None, None if i % 2 else "http://example.org", *case)
        for i, case in enumerate(cases)
    ]
    return [*rows, rows[5]]


def write_corpus(folder: Path, extra_columns=(), **rows_by_table) -> str:
    """Write the three corpus tables to Parquet from lists of tuples. Omitted tables are written empty."""
    for name, columns in CORPUS_SCHEMAS.items():
        records = [
            dict(zip(columns, row, strict=True)) for row in rows_by_table.get(name, [])
        ]
        table = pa.Table.from_pylist(records, pa.schema(columns.items()))
        for column in extra_columns:
            table = table.append_column(
                column, pa.array(["extra"] * len(table), pa.string())
            )
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def run_reference_sql(folder: str, query_name: str) -> list[tuple]:
    """Run the named SQL file in DuckDB against the folder's ``documents`` table and return the rows."""
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS SELECT * FROM '{folder}/documents.parquet'"
        )
        return connection.sql(build_duckdb_sql(query_name)).fetchall()


def read_rows(folder: str, table_name: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(f"{folder}/{table_name}.parquet", columns=list(columns))
    return [tuple(row.values()) for row in arrow_table.to_pylist()]
