"""Jobs over whole tables: eight against a plain version of what they return, two learned ones by folds and score range."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from hashlib import sha256
from math import floor
from zlib import crc32

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from possum.llm import queries
from possum.llm.bpe import tokenizer_file
from possum.sources.tables import read_table

digest = lambda text: sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()


@pytest.fixture(scope="module")
def texts(spark, sf0001) -> dict[int, str]:
    return {r.doc_id: r.text or "" for r in read_table(spark, sf0001, "documents").collect()}


def rows(df, *columns: str) -> Counter:
    return Counter(tuple(r) for r in df.select(*columns).collect())


def encoded(name: str, texts: dict[int, str]) -> tuple[Tokenizer, dict[int, list[int]]]:
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer, {i: tokenizer.encode(t, add_special_tokens=False).ids for i, t in texts.items()}


def test_token_files_hold_all_ids_in_order(spark, sf0001, texts):
    _, ids = encoded("word_bpe_49k.json", texts)
    expected, start = Counter(), 0
    for i in sorted(ids):
        own = np.array(ids[i] + [1], "<u4")
        expected[i, start, len(own), crc32(own.tobytes())] += 1
        start += len(own)
    assert rows(queries.token_file_documents(spark, sf0001), "doc_id", "start", "n_tokens", "ids_crc32") == expected


def test_tokens_decode_to_the_text(spark, sf0001, texts):
    tokenizer, ids = encoded("byte_bpe_50k.json", texts)
    expected = Counter(
        (i, len(x), digest(np.array(x, "<u4").tobytes()), digest(tokenizer.decode(x, skip_special_tokens=False))) for i, x in ids.items()
    )
    assert rows(queries.token_round_trip(spark, sf0001), "doc_id", "n_tokens", "ids_sha256", "decoded_sha256") == expected


def test_repeated_passages_go(spark, sf0001, texts):
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t) for i, t in texts.items()}
    seen = Counter(tuple(w[k:k + 35]) for w in words.values() for k in range(len(w) - 34))
    expected = Counter()
    for i, w in words.items():
        gone = {j for k in range(len(w) - 34) if seen[tuple(w[k:k + 35])] > 1 for j in range(k, k + 35)}
        expected[i, len(w), len(gone), digest(" ".join(x for j, x in enumerate(w) if j not in gone))] += 1
    assert rows(queries.repeated_passages(spark, sf0001), "doc_id", "n_words", "n_removed", "kept_sha256") == expected


def test_near_duplicates_share_a_component(spark, sf0001, texts):
    prints = {}
    for i, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text))
        shingles = [" ".join(words[k:k + 4]) for k in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    root = {}
    for i in sorted(prints):
        if i not in root:
            open_ids, root[i] = [i], i
            while open_ids:
                one = open_ids.pop()
                near = [j for j in prints if j not in root and (prints[one] ^ prints[j]).bit_count() <= 4]
                root.update(dict.fromkeys(near, i))
                open_ids += near
    expected = Counter((i, f"{prints[i]:016x}", root[i]) for i in prints)
    assert rows(queries.near_duplicate_documents(spark, sf0001), "doc_id", "fingerprint", "component_id") == expected


def test_exact_copies_keep_the_last(spark, sf0001, texts):
    groups = defaultdict(list)
    for i, text in texts.items():
        groups[text].append(i)
    expected = Counter((i, max(g), len(g), i == max(g), digest(t)) for t, g in groups.items() for i in g)
    found = queries.exact_duplicate_documents(spark, sf0001)
    assert rows(found, "doc_id", "keep_id", "group_size", "kept", "text_sha256") == expected


def test_known_forms_of_secrets(spark, sf0001, texts):
    assign = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    expected = Counter()
    for i, text in texts.items():
        found = [(m.start(), 0, "assign", m.end()) for m in assign.finditer(text) if len(m[1]) >= 12]
        found += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
        found += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
        kinds = Counter(f[2] for f in found)
        listed = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in sorted(found))
        expected[i, kinds["assign"], kinds["access"], kinds["hex"], digest(listed)] += 1
    assert rows(queries.document_secrets(spark, sf0001), "doc_id", "n_assign", "n_access", "n_hex", "base_sha256") == expected


def test_nearest_vectors(spark, sf0001):
    held = {r.vec_id: np.array([floor(256 * x) for x in r.embedding]) for r in read_table(spark, sf0001, "embeddings").collect() if r.embedding}
    expected = Counter()
    for q in (i for i in held if i % 50 == 0):
        best = sorted((-int(held[q] @ v), i) for i, v in held.items() if i != q)[:5]
        expected.update((q, rank, i, -score) for rank, (score, i) in enumerate(best, 1))
    assert rows(queries.nearest_vectors(spark, sf0001), "query_id", "rank", "vec_id", "score") == expected


def test_site_rules_name_the_longest_match(spark, sf0001):
    expected = Counter()
    for r in read_table(spark, sf0001, "pages").collect():
        _, _, rest = (r.url or "").partition("://")
        host, path = re.match(r"([^/?#]*)([^?#]*)", rest).groups()
        host = re.sub("[A-Z]+", lambda m: m[0].lower(), host)
        fits = []
        for rule in queries.SITE_RULES:
            site, _, start = rule.text.partition("/")
            if f".{host}".endswith(f".{site}") and path.startswith(f"/{start}"):
                fits.append(rule.text)
        expected[r.page_id, host, path, max(fits, key=len, default=None)] += 1
    assert rows(queries.page_verdicts(spark, sf0001), "page_id", "host", "path", "rule") == expected


def test_folds_are_held_out(spark, sf0001, texts):
    for job, folds, out in ((queries.document_languages, 4, 2), (queries.toxic_documents, 3, 1)):
        found = job(spark, sf0001)
        assert rows(found, "doc_id", "held_out") == Counter((i, crc32(str(i).encode()) % folds == out) for i in texts)
        assert found.where("score is null or score < 0 or score > 1").count() == 0
