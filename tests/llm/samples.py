"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random

from tokenizers import Tokenizer

from rentframe.llm.corpus import resolve_tokenizer_path
from rentframe.sources.sizes import create_literal_table

BYTE_BPE = "byte_bpe_50k.json"
WORD_BPE = "word_bpe_49k.json"
PIECE_BPE = "piece_bpe_32k.model"

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\v\f\r ",
    "one",
    "Two Words",
    "  leading and  double   blanks, trailing  ",
    "it's we'll THEY'RE 'quoted'.'s",
    "line one\n\nline two \n line three\r\n",
    "ÉCOLE école école İstanbul ΟΔΟΣ. straße ﬁn",
    "no-break  space  em　 wide\u0085 next\x1c sep é\n\n",
    "日本語のテキスト、中文文本。 한국어 🙂👩‍👩‍👧 \U0001f600",
    "before <|endoftext|> after<|endoftext|>. <|startoftext|><|ENDOFTEXT|>",
    "nul\x00byte and ▁block ▁▁ 12345 3.14 a.b,c;d!!e###f$$$",
    "x" * 3000,
    "ab" * 700 + " " + "=" * 500 + " " * 200 + "end",
]

# Column names that the operators use internally, included to test for name collisions.
CONFLICTING_COLUMNS = """row row_key place score scan ids piece start length offset pool fingerprint host kept measures
    names replacements matches shard toxic weight fold old new n_replaced n_words""".split()


def generate_text(rng: random.Random, num_words: int) -> str:
    """Generate sentences of synthetic words with a skewed frequency distribution."""
    syllables = ["ba", "ne", "ti", "lo", "ru", "ka", "se", "mi", "do", "fu", "ge", "pa"]
    words = (
        "".join(rng.choices(syllables, k=rng.choice([1, 2, 2, 3, 3])))
        for _ in range(num_words)
    )
    return "".join(
        word + rng.choice([" "] * 12 + [", ", ". ", ".\n"]) for word in words
    ).strip()


def make_edge_case_rows() -> list[tuple]:
    """Build (doc_id, text) rows covering nulls, ties, duplicate rows, a duplicate ID and a very long text."""
    rng = random.Random(1)
    rows = [(3 * i - 7, text) for i, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [(100 + i, generate_text(rng, rng.randrange(1, 300))) for i in range(30)]
    rows += [
        rows[-1],
        (120, "another text under a taken id"),
        (None, "a row without an id"),
    ]
    return [*rows, (2**40, generate_text(rng, 60_000))]


def make_corpus_df(spark, rows, schema: str = "doc_id long, text string"):
    """Create a DataFrame from ``rows``, with extra columns whose names collide with the operators' own."""
    return create_literal_table(spark, rows, schema).selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS)
    )


def reference_token_ids(tokenizer_file: str, texts) -> list[list[int]]:
    """Encode each full text with the tokenizers library and return the token IDs."""
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(tokenizer_file)))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def sorted_rows(rows) -> list[tuple]:
    """Return the rows as sorted tuples for order-independent comparison."""
    return sorted(map(tuple, rows), key=repr)
