"""Small synthetic corpora and pure-Python reference implementations of the operators."""

import math
import random
import re
from collections import Counter
from itertools import combinations, groupby

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")

# Synthetic texts, each covering one kind of edge case.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "a",
    "\x00",
    "tab\tvertical\x0bform\x0creturn\r\nunit\x1fnext\x85no\xa0break",
    "ΟΔΟΣ İstanbul straße ǅ ﬁ",
    "é é Å 한국어 한 日本語 ٣ ½ ²",
    "🔒 👩‍💻 \U0010ffff ﻿�",
    "it's I'LL 'tis ''s we've!'d",
    "one<|endoftext|>two <|startoftext|><|endoftext|> <|ENDOFTEXT|> <|endoftext",
    "a" * 1001,
    "ab" * 700,
    "  leading and trailing  \n  ",
]


def generate_text(seed, n_words, line_words=12):
    """Generate lines of synthetic words, each ending in a full stop. Different seeds share no word 5-grams."""
    rng = random.Random(seed)
    syllables = "ka lo mi nu re sé ta vo wi zü".split()
    stop_words = ["the", "of", "and"]
    words = [
        (
            "".join(rng.choices(syllables, k=rng.randint(2, 4)))
            if i % 3
            else rng.choice(stop_words)
        )
        for i in range(n_words)
    ]
    lines = (words[i : i + line_words] for i in range(0, n_words, line_words))
    return "\n".join(" ".join(line) + "." for line in lines)


def replace_random_words(text, seed, n_edits):
    """Replace `n_edits` randomly chosen words in the text with new ones."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.getrandbits(32)}"
    return " ".join(words)


def make_documents_df(spark, texts, sources=None):
    """Create a documents DataFrame with sequential IDs starting at 0."""
    rows = [
        (
            doc_id,
            text,
            "xx",
            sources[doc_id] if sources else "site",
            None if text is None else len(text),
        )
        for doc_id, text in enumerate(texts)
    ]
    return spark.createDataFrame(rows, DOCUMENT_SCHEMA).coalesce(2)


def collect_sorted(df, key="doc_id"):
    return sorted(df.collect(), key=lambda row: row[key])


def compute_base_counts(text):
    words = WORD_PATTERN.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
    }


def count_shingles(text, size=5):
    words = WORD_PATTERN.findall((text or "").lower())
    return Counter(
        tuple(words[i : i + size]) for i in range(max(len(words) - size + 1, 1))
    )


def probability_jaccard(x, y):
    if max(*x.values(), *y.values()) == 1:
        return len(x.keys() & y.keys()) / len(x.keys() | y.keys())
    x, y = (
        Counter({key: 1 + math.log(n) for key, n in counts.items()})
        for counts in (x, y)
    )
    all_keys = x.keys() | y.keys()
    return sum(
        1 / sum(max(x[j] / x[i], y[j] / y[i]) for j in all_keys)
        for i in x.keys() & y.keys()
    )


def find_duplicate_classes(texts, threshold=0.8):
    """Return the lowest index in each text's near-duplicate class, using all-pairs comparison."""
    shingles, class_ids = [count_shingles(text) for text in texts], list(
        range(len(texts))
    )
    for a, b in combinations(range(len(texts)), 2):
        min_id, max_id = sorted((class_ids[a], class_ids[b]))
        if (
            min_id != max_id
            and probability_jaccard(shingles[a], shingles[b]) >= threshold
        ):
            class_ids = [
                min_id if class_id == max_id else class_id for class_id in class_ids
            ]
    return class_ids


def remove_repeated_substrings(texts, min_length=400):
    """Return the maximal removed byte ranges and the remaining bytes for each text."""
    encoded = [(text or "").encode() for text in texts]
    substring_counts = Counter(
        data[i : i + min_length]
        for data in encoded
        for i in range(len(data) - min_length + 1)
    )
    results = []
    for data in encoded:
        removed_mask = bytearray(len(data))
        for i in range(len(data) - min_length + 1):
            if substring_counts[data[i : i + min_length]] > 1:
                removed_mask[i : i + min_length] = b"\x01" * min_length
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(data)), removed_mask.__getitem__)
            if is_removed
        ]
        remaining = bytes(
            byte for byte, is_removed in zip(data, removed_mask) if not is_removed
        )
        results.append(([(run[0], run[-1] + 1) for run in runs], remaining))
    return results
