"""Builders for small test corpora. All text is synthetic."""

import os
import random
import re

import pyarrow as pa
import pyarrow.parquet as pq

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Column names that the operators use internally.
CONFLICTING_COLUMNS = "size row key node words score spans text_hash shard slot weight row_no verdict".split()


def tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed, num_words, vocabulary=3000):
    """Generate sentences of random pseudo-words from a seed."""
    rng = random.Random(seed)

    def generate_word(position):
        word_id = rng.randrange(vocabulary)
        word = "".join("bdfgklmnpr"[int(d)] + "aeiou"[int(d) % 5] for d in str(word_id))
        return word + "." * (position % 12 == 11) + " \n"[position % 60 == 59]

    return "".join(map(generate_word, range(num_words))).strip()


def build_documents(texts, sources=("a",)):
    """Build rows for the documents table with sequential IDs."""
    return [
        (
            doc_id,
            text,
            "en",
            sources[doc_id % len(sources)],
            None if text is None else len(text),
        )
        for doc_id, text in enumerate(texts)
    ]


def build_edge_case_documents():
    """Build rows with nulls, blank and long texts, duplicates, shared passages and tokenizer edge cases."""
    passage = generate_text("shared", 70)
    texts = [
        *(generate_text(n, 20 + 23 * n) for n in range(24)),
        *(
            None,
            "",
            " \t\n\x0b\x0c\r",
            "one",
            "Two WORDS",
            generate_text("huge", 40_000),
            "echo " * 9000,
        ),
        *(
            generate_text(9, 227),
            generate_text(9, 227).upper(),
            generate_text(20, 480) + " more",
        ),
        *(
            f"{generate_text(-n, 30)}\t{passage}\n{generate_text(100 + n, n)}"
            for n in range(3)
        ),
        "É\u00a0é\u2003x\x1cy\x85z\x00 😀 e\u0301 İ ΟΔΟΣ it's 'll '' <|endoftext|>a<|startoftext|> ",
        "line one\n\n \nline one\nline one \r\nline one",
    ]
    rows = build_documents(texts, ["hot", "b", "hot", None, "hot", "B", "é"])
    return [
        (n - 3, text, lang if n % 5 else None, *rest) for n, text, lang, *rest in rows
    ]


def write_tables(folder, docs, labels=()):
    """Write the documents and labels tables, adding ``CONFLICTING_COLUMNS`` to the documents."""
    names = DOCUMENTS_SCHEMA.split()[::2]
    dtypes = [pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64()]
    columns = {
        name: pa.array([row[i] for row in docs], dtypes[i])
        for i, name in enumerate(names)
    }
    columns |= {
        name: pa.array(["extra"] * len(docs), pa.string())
        for name in CONFLICTING_COLUMNS
    }
    pq.write_table(pa.table(columns), folder / "documents.parquet")
    label_columns = [pa.array([row[i] for row in labels], pa.int64()) for i in range(2)]
    pq.write_table(
        pa.table(label_columns, ["doc_id", "toxic"]), folder / "labels.parquet"
    )
    return str(folder)


def reference_connected_components(ids, edges):
    """Map each ID to its connected component by propagating the minimum ID until convergence."""
    component_ids = {node: node for node in ids}
    while any(component_ids[a] != component_ids[b] for a, b in edges):
        for a, b in edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids
