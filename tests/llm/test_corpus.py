"""The corpus operators against brute-force versions on small tables that the tests make up."""

from __future__ import annotations

import gc
import random
import re
import tracemalloc
import zlib
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from vulnspark.llm import decontamination, elias_fano, licenses, mixing, personal_data, quality_classifier, quality_rules, secrets, similar_documents, statistics, token_files, url_filter
from vulnspark.llm.spans import digest

WORDS = "[^\x20\x09-\x0d]+"
COLUMNS = "doc_id long, text string, lang string, source string, n_words string, row int"


@pytest.fixture(scope="module")
def odd_documents(spark):
    """Nulls, empty and very long texts, repeated rows and ids, and columns with clashing names."""
    prose = " ".join(f"word{i % 97}x{i % 89}" for i in range(300))
    rows = [(1, None, "en", "a", "x", 1), (2, "", None, None, None, None), (None, prose, "en", "a", "x", 1), (3, " \n ", "en", None, "x", 1)]
    rows += [(4, prose, "en", "a", "x", 1)] * 2 + [(4, "another text " * 3, "en", "b", "x", 1), (5, prose + " end", "en", "b", "x", 1)]
    rows += [(6, "a" * 50_000, "en", "b", "x", 1), (7, "same line\n" * 9_000, "en", "b", "x", 1)]
    return spark.createDataFrame(rows, COLUMNS)


def made_up_texts(seed: int, parts: list[str], count: int = 1500) -> list[str]:
    chosen = random.Random(seed)
    return ["".join(chosen.choice(parts) for _ in range(chosen.randint(0, 30))) for _ in range(count)]


def test_text_counts_match_plain_python():
    texts = made_up_texts(1, ["one ", "two ", "three\n", "é#", " ", "\t", "a ", "b ", "\n"])
    found = statistics.count_texts(pa.array([*texts, None])).to_pylist()
    for text, got in zip([*texts, ""], found):
        words = re.findall(WORDS, text)
        windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
        covered = {i + k for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for k in range(5)}
        lines = [line for line in text.split("\n") if re.search(WORDS, line)]
        expected = (len(words), sum(map(len, words)), len(covered), len(lines) - len(set(lines)), len(set(words)))
        assert (got["n_words"], got["word_chars"], got["n_repeat_words"], got["n_dup_lines"], got["n_distinct_words"]) == expected


def test_quality_rules_keep_prose_and_drop_symbols(spark):
    chosen = random.Random(2)
    prose = [" ".join(chosen.choice("abcdefgh") * chosen.randint(2, 8) + str(chosen.randint(0, 99)) for _ in range(60)) for _ in range(300)]
    rows = [(i, text, "en", "s") for i, text in enumerate(prose)] + [(900, " ".join(w + "%%%" for w in prose[0].split()), "en", "s"), (901, "too short", "en", "s")]
    kept = {r.doc_id for r in quality_rules.keep_good(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()}
    assert kept == set(range(300))


def test_personal_data_matches_the_plain_patterns():
    def plain(text: str) -> list[tuple]:
        found = [(m.start(), 0, m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        found += [(m.start(), 1, m.end()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if max(map(int, m[0].split("."))) < 256]
        cards = ((m, re.sub("[^0-9]", "", m[0])) for m in re.finditer(r"[0-9]([ -]?[0-9])+", text))
        found += [(m.start(), 2, m.end()) for m, d in cards if 12 <= len(d) <= 19 and personal_data.luhn(list(map(int, d)))]
        found += [(m.start(), 3, m.end()) for m in re.finditer(r"\+[0-9][ ().0-9-]+[0-9]", text) if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15]
        return sorted(found)

    # Made-up addresses and the well-known test number of a card.
    for text in made_up_texts(3, ["a", ".", "@", "1", "20", "-", " ", "+", "(", "%", "é", "4111111111111111", "b.c", "@x.y", "127.0.0.1"]):
        base = [(s, personal_data.KINDS.index(k), e) for k, s, e, _ in personal_data.find_spans(text) if k in personal_data.BASE_KINDS]
        assert base == plain(text), text
    assert personal_data.luhn([int(c) for c in "4111111111111111"]) and not personal_data.luhn([int(c) for c in "4111111111111112"])
    assert [s[0] for s in personal_data.find_spans("IBAN GB82 WEST 1234 5698 7654 32")] == ["iban"]


def test_bank_accounts_end_where_their_country_says():
    # Published sample numbers, not real accounts.
    accounts = ["BE68 5390 0754 7034", "AT61 1904 3002 3457 3201", "ES91 2100 0418 4502 0005 1332", "DE89 3704 0044 0532 0130 00", "SE4550000000058398257466"]
    for account in accounts:
        for after in ("", " BIC: GKCCBEBB", " EUR", " ABCD EFGH", ", ok", f" {accounts[0]}"):
            found = [(s, e) for k, s, e, _ in personal_data.find_spans(f"IBAN: {account}{after}") if k == "iban"]
            ends = [(6, 6 + len(account))] + [(7 + len(account), 7 + len(account + accounts[0]))] * (after[1:] == accounts[0])
            assert found == ends, (account, after)
    assert not personal_data.find_spans("IBAN: BE68 5390 0754 7035 BIC: GKCCBEBB")


def test_secrets_match_the_plain_patterns(spark):
    # Made-up pieces of credentials.
    texts = [*made_up_texts(4, ["a", "1", "f", " ", "=", ":", '"', "é", "Token", "password", "API_KEY", "AKIA", "ABCDEF123", "deadbeef00112233"], 800), "", None]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    name = "|".join("".join(f"[{c}{c.upper()}]" if c.isalpha() else "_?" for c in n) for n in ("password", "passwd", "secret", "token", "api_key"))
    for row in digest(secrets.find_secrets(frame), secrets.KINDS).collect():
        text = texts[row.doc_id] or ""
        assigned = [m for m in re.finditer(rf"""(?:{name})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text) if len(m[1]) >= 8]
        found = [(m.start(), 0, f"assign:{m.start()}:{m.end()}") for m in assigned]
        found += [(m.start(), 1, f"access:{m.start()}:{m.end()}") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
        found += [(m.start(), 2, f"hex:{m.start()}:{m.end()}") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
        assert [s for s in row.spans.split(",") if s and not s.startswith("entropy")] == [s for _, _, s in sorted(found)]


def test_random_letters_are_secrets_and_words_are_not(spark):
    # Made-up keys.
    keys = ["qWzKxRtYpLmNbVcDsFgHjEuIoAaTZkQX", "QWZKXRTYPLMNBVCDSFGHJEUIOATZKQXW"]
    words = ["Content-Security-Policy-Report-Only", "MAXIMUM_QUEUE_LENGTH_BY_FORK_", "getElementsByClassNameOfParent", "quickbrownfoxjumpsthelazydog", "YOUR-qWzKxRtYpLmNbVcDsFgH", "A-" * 4_000]
    frame = spark.createDataFrame([(i, f"see {text} here") for i, text in enumerate(keys + words)], "doc_id long, text string")
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in secrets.find_secrets(frame).collect()}
    assert found == {i: [("entropy", 4, 36)] * (i < len(keys)) for i in range(len(keys + words))}


def test_similar_groups_match_brute_force(spark):
    chosen = random.Random(5)
    bases = [[str(chosen.randint(0, 400)) for _ in range(chosen.randint(1, 60))] for _ in range(30)]
    texts = []
    for _ in range(400):
        words = list(chosen.choice(bases))
        for _ in range(chosen.choice([0, 1, 1, 2, 3])):
            words[chosen.randrange(len(words))] = str(chosen.randint(0, 400))
        texts.append(" ".join(words))
    sets = [{tuple(w[i : i + 4]) for i in range(max(1, len(w) - 3))} for w in map(str.split, texts)]
    group = list(range(len(sets)))
    for i, own in enumerate(sets):
        for j in range(i):
            if 100 * len(own & sets[j]) >= 85 * len(own | sets[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    frame = spark.createDataFrame([*enumerate(texts), (1000, None), (1001, "")], "doc_id long, text string")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents.similar_groups(frame).collect()}
    assert found == {i: (len(sets[i]), group[i]) for i in range(len(sets))} | {1000: (0, 1000), 1001: (0, 1001)}


def test_pipeline_drops_near_copies_from_four_fifths_on(spark):
    words = [f"w{i}" for i in range(96)]
    # Two changed words leave 82 of 102 runs of five words in common, but only 85 of 101 runs of four.
    near = [*words[:30], "x", *words[31:70], "y", *words[71:]]
    far = [*words[:20], "x", *words[21:50], "y", *words[51:80], "z", *words[81:]]
    frame = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(near)), (3, " ".join(far))], "doc_id long, text string")
    assert {r.doc_id for r in corpus_pipeline.drop_similar(spark, frame, "").collect()} == {1, 3}
    assert similar_documents.keep_one_of_each_group(frame).count() == 3


def test_bands_miss_as_few_pairs_at_any_similarity():
    assert similar_documents.band_shape((85, 100)) == (40, 6)
    for percent in range(5, 101, 5):
        bands, length = similar_documents.band_shape((percent, 100))
        assert (1 - (percent / 100) ** length) ** bands <= similar_documents.MISSED


def test_elias_fano_round_trip():
    random_numbers = np.random.default_rng(6)
    for count, top in [(0, 1), (1, 5), (700, 3), (700, 10**12)]:
        values = np.sort(random_numbers.integers(-3, top, count))
        read = elias_fano.EliasFano(elias_fano.encode(values))
        assert read.decode().tolist() == values.tolist() and [read.select(i) for i in range(count)] == values.tolist()


def test_token_files_hold_what_the_tokenizer_returns(spark, odd_documents):
    path = token_files.default_tokenizer()
    whole = token_files.TextEncoder(path)
    texts = ["a  ć ́x", "<|endoftext|> hi<|endoftext|>x", "it's 's 12a34 $$$", "é 日本語", "Σας ΟΔΟΣ", " b"]
    assert token_files.WordEncoder(path).encode([t.encode() for t in texts]) == whole.encode([t.encode() for t in texts])
    rows = token_files.tokenize(spark, odd_documents, path).orderBy("start").collect()
    expected = []
    for row in odd_documents.collect():
        ids = np.frombuffer(whole.encode([(row.text or "").encode()])[0] + b"\x02\x00", "<u2")
        expected.append((row.doc_id or -1, len(ids), zlib.crc32(ids.astype("<u4"))))
    assert sorted((r.doc_id or -1, r.n_tokens, r.ids_crc32) for r in rows) == sorted(expected)
    assert [r.start for r in rows] == np.cumsum([0] + [r.n_tokens for r in rows])[:-1].tolist()
    assert [r.doc_id or -1 for r in rows] == sorted(r.doc_id or -1 for r in rows)


def test_words_that_come_back_are_encoded_once(monkeypatch):
    encoder, encoded = token_files.WordEncoder(token_files.default_tokenizer()), []

    def one_id_a_word(lines, add_special_tokens):
        """Stands in for the tokenizer, which takes long for so many words."""
        encoded.extend(word for line in lines for word in line.split())
        spans = [[match.span() for match in re.finditer(r"\S+", line)] for line in lines]
        return [SimpleNamespace(ids=[b - a for a, b in each], offsets=each) for each in spans]

    monkeypatch.setattr(encoder, "tokenizer", SimpleNamespace(encode_batch=one_id_a_word))
    texts = [" ".join(map(str, range(first, first + 20_000))).encode() for first in range(0, 400_000, 20_000)]
    for text in texts * 2:
        assert encoder.encode([text, b"", b" 7\n12 "])[1:] == [b"", b"\x01\x00\x02\x00"]
    assert len(encoded) == len(set(encoded)) == 400_000


def test_remembered_words_take_little_memory():
    encoder = token_files.WordEncoder(token_files.default_tokenizer())
    text = " ".join(map(str, range(100_000))).encode()
    arrow = pa.total_allocated_bytes()
    tracemalloc.start()
    try:
        encoder.encode([text])
        gc.collect()
        held = tracemalloc.get_traced_memory()[0] + pa.total_allocated_bytes() - arrow
    finally:
        tracemalloc.stop()
    assert held < 60 * 100_000


def test_forgotten_words_are_encoded_again(monkeypatch):
    monkeypatch.setattr(token_files, "_CACHE_WORDS", 50)
    encoder, plain = (kind(token_files.default_tokenizer()) for kind in (token_files.WordEncoder, token_files.TextEncoder))
    chosen = random.Random(5)
    for _ in range(30):
        texts = [" ".join(str(int(chosen.paretovariate(0.4))) for _ in range(chosen.randint(0, 40))).encode() for _ in range(3)]
        assert encoder.encode(texts) == plain.encode(texts)
        assert len(encoder.words) == len(encoder.ids) == len(encoder.came_back) <= 50


def test_mixture_meets_its_targets(spark):
    chosen = random.Random(7)
    rows = [(i, "w " * chosen.randint(1, 80), chosen.choice("aaaaabbc")) for i in range(2000)]
    found = mixing.mixture(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    taken = Counter()
    for row in found:
        taken[row.target] += row.taken
        assert row.taken <= 3 * row.size
    assert sum(taken) == pytest.approx(sum(r.size for r in found))
    assert all(abs(words - target) <= 0.01 * target for target, words in taken.items())


def test_leaks_are_found_with_a_few_edits(spark):
    passage = "The quick survey of northern rivers found that seven of the nine largest had shifted their beds within a century."
    edited = passage.replace("seven", "sevn").upper()
    rows = [(1, f"before {passage} after"), (2, f"x\n{edited}"), (3, "The quick survey of rivers is a different text altogether."), (4, None), (5, "")]
    benchmark = spark.createDataFrame([(10, passage), (11, None), (12, "short")], "item_id long, text string")
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontamination.find_leaks(documents, benchmark).collect()} == {(1, 10), (2, 10)}
    assert {r.doc_id for r in decontamination.remove_leaks(documents, benchmark).collect()} == {3, 4, 5}


def test_items_without_an_id_leak_too(spark):
    passage = "A passage of a benchmark row that has lost its number but must not stay in any document."
    benchmark = spark.createDataFrame([(None, passage)], "item_id long, text string")
    documents = spark.createDataFrame([(1, f"before {passage}"), (2, "another text")], "doc_id long, text string")
    assert [(r.doc_id, r.item_id) for r in decontamination.find_leaks(documents, benchmark).collect()] == [(1, None)]
    assert [r.doc_id for r in decontamination.remove_leaks(documents, benchmark).collect()] == [2]


def test_excerpts_leak_wherever_they_start():
    def fewest_edits(region: str, text: str) -> int:
        row = [0] * (len(text) + 1)
        for i, letter in enumerate(region, 1):
            new = [i]
            for j, other in enumerate(text, 1):
                new.append(min(row[j - 1] + (letter != other), row[j] + 1, new[-1] + 1))
            row = new
        return min(row)

    chosen = random.Random(9)
    item = "".join(chosen.choice("abcdefghij klmnop") for _ in range(330)).replace("  ", " x").strip()
    index = decontamination.build_index([(7, item)])
    texts = [f"some other words {item[start : start + 100]}" for start in range(len(item) - 99)]
    assert all(leaks and leaks[0]["edits"] == 0 for leaks in index.matches(pa.array(texts)))
    for edits in (3, 5, 7):
        part = list(item[40:150])
        for place in chosen.sample(range(3, 107), edits):
            part[place] = chosen.choice(["", "#", part[place] + "#"])
        text = "before " + "".join(part) + " after"
        counts = [fewest_edits(item[start : start + 100], text) for start in range(len(item) - 99)]
        near = [count for count in counts if count <= 5]
        assert index.matches(pa.array([text])) == [[{"item": 7, "regions": len(near), "edits": min(near)}] if near else []]


def test_page_rules_and_reputation(spark):
    urls = ["http://a.example.NET/en/1", "http://example.net/de/", "https://x.org/fr/?q", "http://bad.test/1", "nothing", None, "http://notnet/en/"]
    rows = [(i, url, True) for i, url in enumerate(urls)] + [(100 + i, "http://bad.test/x", False) for i in range(60)] + [(200 + i, f"http://h{i % 9}.ok/x", True) for i in range(90)]
    found = {r.page_id: r for r in url_filter.judge_pages(spark.createDataFrame(rows, "page_id long, url string, good boolean")).collect()}
    assert [found[i].rule for i in range(7)] == ["example.net/en/", "net/", "org/fr/", None, None, None, None]
    assert (found[0].host, found[0].path, found[0].verdict, found[1].verdict) == ("a.example.net", "/en/1", "allow", "block")
    assert found[3].verdict == "block" and found[200].verdict == "allow" and (found[5].host, found[5].path) == ("", "")


def test_licence_notices(spark):
    rows = [(1, "text\nReleased under the MIT License.\nmore"), (2, "She lost her fishing license on Monday."), (3, None), (4, "")]
    found = licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [(r.doc_id, r.paragraph, r.family) for r in found] == [(1, 1, "MIT")]


def test_notices_are_found_with_any_punctuation(spark):
    notices = [(family, text) for family, texts in licenses.NOTICES.items() if family != licenses.UNKNOWN for text in texts]
    notices += [("MIT", "of this software and associated documentation files"), ("Creative Commons", "Released under CC-BY-SA 4.0.")]
    changed = [re.sub("[^A-Za-z0-9]+", between, text) for between in (" ", "-", " * ", "_/") for _, text in notices]
    frame = spark.createDataFrame(list(enumerate([text for _, text in notices] + changed)), "doc_id long, text string")
    found = {r.doc_id: r.family for r in licenses.find_licenses(frame).collect()}
    assert found == {i: notices[i % len(notices)][0] for i in range(5 * len(notices))}


def test_spdx_lines_name_their_family(spark):
    names = {"MIT": "MIT", "Apache-2.0": "Apache-2.0", "GPL-2.0-only": "GPL", "GPL-3.0-or-later": "GPL", "GPL-2.0": "GPL", "LGPL-2.1-or-later": "GPL", "AGPL-3.0-only": "GPL"}
    names |= {"BSD-3-Clause": "BSD", "BSD-2-Clause": "BSD", "CC-BY-4.0": "Creative Commons", "CC-BY-NC-4.0": "Creative Commons", "CC0-1.0": "Creative Commons"}
    names |= {"LicenseRef-Proprietary": "proprietary", "Zlib": "Zlib", "BSL-1.0": None, "EPL-2.0": "EPL"}
    lines = [(f"{mark}SPDX-License-Identifier: {name}", family) for name, family in names.items() for mark in ("", "// ")]
    frame = spark.createDataFrame([(i, f"{line}\nint x;") for i, (line, _) in enumerate(lines)], "doc_id long, text string")
    found = {r.doc_id: r.family for r in licenses.find_licenses(frame).collect()}
    assert found == {i: family for i, (_, family) in enumerate(lines) if family}


def test_classifier_separates_held_out_documents(spark):
    chosen = random.Random(8)
    rows = []
    for i in range(1200):
        words = [chosen.choice("bcdfg") + chosen.choice("aeiou") * chosen.randint(1, 5) for _ in range(chosen.randint(20, 90))]
        rows.append((i, " ".join(words) if i % 3 else " ".join(w.upper() + "!!" for w in words), int(i % 3 > 0)))
    frame = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    scored = quality_classifier.quality_scores(frame.select("doc_id", "text"), frame.select("doc_id", "quality")).where("held_out").join(frame, "doc_id")
    assert scored.where("predicted = quality").count() >= 0.98 * scored.count() > 0


def test_odd_and_empty_tables_pass_every_operator(odd_documents):
    labels = odd_documents.select("doc_id", F.lit(1).alias("quality"))
    count = odd_documents.count()
    for documents, rows in ((odd_documents, count), (odd_documents.where("false"), 0)):
        assert quality_rules.quality_report(documents).count() == rows
        assert quality_classifier.quality_scores(documents, labels.where("false")).count() == rows
        assert mixing.mixture(documents).count() == rows
        assert similar_documents.similar_groups(documents).count() == rows
        for filtered in (quality_rules.keep_good, mixing.mix, similar_documents.keep_one_of_each_group):
            kept = filtered(documents)
            assert kept.columns == odd_documents.columns and kept.count() <= 3 * rows
