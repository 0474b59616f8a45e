import random
import string
import zlib

from tallyhouse.llm.fingerprints import fingerprint, fingerprint_similarity
from tallyhouse.session import create_local_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    sorted_rows,
    make_documents,
    random_text,
    with_conflicting_columns,
)

# Synthetic spam: a repeated character, word or line, both standalone and embedded in other text.
REPEATS = [
    "z" * 9000,
    "ab" * 500,
    *((random_text(n, n % 12 + 1) + "\n") * 300 for n in range(24)),
]
REPETITIVE_TEXTS = [
    *REPEATS,
    *(
        f"{random_text('head', 40)} {text} {random_text('tail', 40)}"
        for text in REPEATS
    ),
]


def reference_fingerprint(text: str | None) -> str:
    """Compute the fingerprint with an incremental rolling hash and a sequential scan for chunk boundaries."""
    data = (text or "").encode()
    base = 0x9E3779B1
    rolling_hash = 0
    hashes = []
    for i, byte in enumerate(data):
        outgoing_term = (data[i - 7] + 1) * base**7 if i >= 7 else 0
        rolling_hash = (rolling_hash - outgoing_term + byte + 1) * base % 2**32
        hashes.append(rolling_hash)

    def split_chunks(size: int) -> list[bytes]:
        boundaries = [0]
        while boundaries[-1] < len(data):
            candidate_ends = range(
                min(boundaries[-1] + max(size // 4, 1), len(data)),
                boundaries[-1] + 3 * size + 1,
            )
            trigger_points = (
                end
                for end in candidate_ends
                if end == len(data) or hashes[end - 1] < 2**32 // size
            )
            boundaries.append(
                next(trigger_points, None)
                or min(candidate_ends, key=lambda end: hashes[end - 1])
            )
        return [data[a:b] for a, b in zip(boundaries, boundaries[1:])]

    block_size = next(2**power for power in range(1, 40) if len(data) <= 64 * 2**power)
    alphabet = string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/"
    fine, coarse = (
        "".join(alphabet[zlib.crc32(chunk) % 64] for chunk in split_chunks(size))
        for size in (block_size, 2 * block_size)
    )
    return f"{block_size}:{fine}:{coarse}:{zlib.crc32(data):08x}"


def compute_similarities(spark, pairs) -> list[float]:
    pairs_df = create_local_df(spark, pairs, "a string, b string").withColumns(
        {name: fingerprint(name) for name in "ab"}
    )
    return [
        row[0] for row in pairs_df.select(fingerprint_similarity("a", "b")).collect()
    ]


def test_fingerprints_match_sequential_reference(spark):
    rows = [
        *EDGE_CASE_TEXTS,
        *((n, random_text(n, n)) for n in range(10, 400, 7)),
        (500, "ab" * 500),
    ]
    rows += enumerate(REPETITIVE_TEXTS, 600)
    actual_df = with_conflicting_columns(make_documents(spark, rows)).select(
        "doc_id", fingerprint("text")
    )
    assert sorted_rows(actual_df.collect()) == sorted_rows(
        (doc_id, reference_fingerprint(text)) for doc_id, text in rows
    )
    assert make_documents(spark, []).select(fingerprint("text")).collect() == []


def test_similarity_matches_known_values(spark):
    cases = [
        ("8:ABCDEFGHIJ:abcde:0", "8:ABCDEFGHIJ:abcde:0", 1.0),
        ("8:ABCDEFGHIJ:abcde:0", "8:ABCDxFGHI:vwxyz:1", 0.8),
        ("16:ABCDEFGH:abcd:0", "8:0123456789:ABCDEF:1", 0.75),
        ("8:0123456789:ABCDEF:1", "16:ABCDEFGH:abcd:0", 0.75),
        ("32:ABCDEFGH:ABCDEFGH:0", "8:ABCDEFGH:ABCDEFGH:1", 0.0),
        ("2:A:A:0", "2:A:A:1", 1 / 7),
        (None, "2:A:A:0", None),
    ]
    cases_df = create_local_df(spark, cases, "a string, b string, expected double")
    assert [
        row[0] for row in cases_df.select(fingerprint_similarity("a", "b")).collect()
    ] == [case[2] for case in cases]


def test_similarity_is_high_for_edited_texts_and_low_for_unrelated_texts(spark):
    rng = random.Random(5)
    texts = [random_text(n, rng.randint(30, 5000)) for n in range(60)]
    edited = [
        text[: (pos := rng.randrange(len(text)))]
        + random_text(pos, len(text) // 80)
        + text[pos:]
        for text in texts
    ]
    assert min(compute_similarities(spark, list(zip(texts, edited)))) > 0.6
    assert max(compute_similarities(spark, list(zip(texts, texts[1:])))) < 0.3


def test_signature_length_is_within_bounds_for_repetitive_texts(spark):
    rows = (
        make_documents(spark, list(enumerate(REPETITIVE_TEXTS)))
        .select(fingerprint("text"))
        .collect()
    )
    for _, fine, coarse, _ in (row[0].split(":") for row in rows):
        assert 11 <= len(fine) <= 256 and 6 <= len(coarse) <= 128


def test_repetitive_text_stays_similar_after_single_character_edit(spark):
    # Simulate corruption by overwriting the middle character.
    pairs = [
        (text, text[: len(text) // 2] + "#" + text[len(text) // 2 + 1 :])
        for text in REPETITIVE_TEXTS
    ]
    assert min(compute_similarities(spark, pairs)) > 0.6
