"""Personal data, contamination, packing, archives and url rules against plain readings of their rules."""

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import pytest

from tidemark.llm import contamination, jobs, packing, personal_data, url_rules, warc

DOCS = "doc_id long, text string, source string"

# Made-up addresses and numbers; the card and bank numbers only pass their check sums.
PERSONAL = [
    None, "", "write to a.b@c.example.org, x@y, @z.com", "p@q.rs_t@u.vw and q@@r.st", "1.2.3.4.5.6.7.8 300.1.1.1 0255.1.1.1 10.0.0.1",
    "card 4111 1111 1111 1111 or 4111-1111-1111-1112; 41111  11111111111", "call +1 (988) 555-2485 or +1 2 or +49.30.1234567-",
    "é𝄞 tel +44 20 7946 0958 é x@é.org a@bé.org", "my iban GB82 WEST 1234 5698 7654 32 is", "password=531ccd051a92ebcb68 and 531ccd051a92ebcb68",
    "x@y.z " * 300, "9" * 5000 + " " + "ab" * 20000 + "@", "+" + "1 " * 9 + "+1.1.1.1.1.1.1.1.1.1",
    "4111111111111111-4111111111111111", "00000000000000 is zeros", "1 2 3 4 5 6 7 8 9 0 1 2 3 4 5",
]


def _luhn(digits):
    return sum(d if k % 2 == 0 else (2 * d - 9 if d > 4 else 2 * d) for k, d in enumerate(map(int, reversed(digits)))) % 10 == 0


def plain_spans(text):
    found = []
    for rank, (kind, pattern) in enumerate((
            ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"), ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
            ("card", r"[0-9]([\x20-]?[0-9])+"), ("phone", r"\+[0-9][\x20().0-9-]+[0-9]"))):
        if kind == "email" and "@" not in (text or ""):
            continue
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if {"email": lambda: True, "ip": lambda: all(int(p) <= 255 for p in m[0].split(".")),
                    "card": lambda: 14 <= len(digits) <= 19 and _luhn(digits), "phone": lambda: 10 <= len(digits) <= 15}[kind]():
                found.append((m.start(), rank, kind, m.end()))
    return sorted(found)


def check_spans(rows, texts):
    for row in rows:
        spans = plain_spans(texts[row["doc_id"]])
        counts = Counter(kind for _, _, kind, _ in spans)
        assert [row["n_email"], row["n_ip"], row["n_card"], row["n_phone"]] == [counts[k] for k in ("email", "ip", "card", "phone")]
        joined = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in spans)
        assert row["base_sha256"] == hashlib.sha256(joined.encode()).hexdigest(), (texts[row["doc_id"]][:200], row["spans"][:200], joined[:200])
        assert not set(filter(None, joined.split(","))) - set(row["spans"].split(","))


@pytest.fixture()
def stored(spark, tmp_path):
    def store(**tables):
        for name, (rows, schema) in tables.items():
            spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / f"{name}.parquet"))
        return str(tmp_path)
    return store


def test_personal_data_on_odd_texts(spark, stored):
    texts = dict(enumerate(PERSONAL))
    # The quadratic plain reading of the long token is left out.
    texts[11] = "9" * 50 + " " + "ab" * 50 + "@"
    where = stored(documents=([(k, t, None) for k, t in texts.items()], DOCS))
    rows = jobs.personal_data_spans(spark, where).collect()
    assert len(rows) == len(texts)
    check_spans(rows, texts)
    spans = {row["doc_id"]: row["spans"] for row in rows}
    assert "iban:8:35" in spans[8]
    assert spans[9] == "secret:9:27"  # the second code has no word before it that tells what it is


def test_personal_data_in_very_long_tokens(spark):
    docs = spark.createDataFrame([(1, PERSONAL[11] * 3, None)], DOCS)
    assert personal_data.find_spans(docs).first()["pii_spans"] == []


def test_personal_data_of_the_stored_documents(spark, sf001):
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    rows = jobs.personal_data_spans(spark, sf001).collect()
    assert len(rows) == len(texts) and sum(r["n_email"] + r["n_card"] for r in rows) > 10
    check_spans(rows, texts)


def test_account_numbers_before_capitals_and_digits(spark):
    # Made-up sentences around the example numbers of the standard.
    german, british = "DE89 3704 0044 0532 0130 00", "GB82 WEST 1234 5698 7654 32"
    texts = [f"{german} Bitte", f"{british} AND", f"{german} 2024", f"{german} {british} OK", f"{german.replace(' ', '')} A", f"{german}7", f"{german[:-1]}1 X"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    kinds = tuple(k for k in personal_data.KINDS if k.name == "iban")
    found = {r["doc_id"]: r["text"] for r in personal_data.redact(docs, kinds=kinds).collect()}
    assert [found[k] for k in range(7)] == ["[IBAN] Bitte", "[IBAN] AND", "[IBAN] 2024", "[IBAN] [IBAN] OK", "[IBAN] A", texts[5], texts[6]]
    spans = {r["doc_id"]: [(s["start"], s["end"]) for s in r["pii_spans"]] for r in personal_data.find_spans(docs, kinds=kinds).collect()}
    assert spans[0] == [(0, 27)] and spans[3] == [(0, 27), (28, 55)]


def test_redaction_keeps_columns_and_the_rest_of_the_text(spark):
    docs = spark.createDataFrame([(1, "to a@b.cd, 10.0.0.1 or +1 (988) 555-2485.", "s"), (2, None, None), (3, "300.1.1.1", "")], DOCS)
    out = personal_data.redact(docs)
    assert out.columns == docs.columns
    assert {r["doc_id"]: r["text"] for r in out.collect()} == {1: "to [EMAIL], [IP] or [PHONE].", 2: None, 3: "300.1.1.1"}


def plain_contamination(texts, items):
    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))
    windows = defaultdict(set)
    for item, text in items:
        w = words(text)
        for k in range(max(1, len(w) - 9) if w else 0):
            windows[tuple(w[k:k + 10])].add(str(item))
    sizes = {len(w) for w in windows}
    out = {}
    for doc, text in texts.items():
        w, hit, found = words(text), set(), set()
        for n in sizes:
            for k in range(len(w) - n + 1):
                if (items_here := windows.get(tuple(w[k:k + n]))) is not None:
                    hit |= set(range(k, k + n))
                    found |= items_here
        out[doc] = (len(w), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit))
    return out


def check_contamination(spark, where, texts, items):
    rows = jobs.benchmark_contamination(spark, where).collect()
    found = {r["doc_id"]: (r["n_words"], r["n_hit"], r["n_items"], r["items_sha256"], r["contaminated"]) for r in rows}
    assert len(rows) == len(texts) and found == plain_contamination(texts, items)
    return found


def test_contamination_on_small_rows(spark, stored):
    long = " ".join(f"w{k}" for k in range(25))
    items = [(1, long), (2, "Short ITEM"), (3, None), (4, "..."), (10, "short, item"), (11, " ".join(f"w{k}" for k in range(5, 15)))]
    texts = {1: None, 2: "", 3: "a short--item! and short item item", 4: "x " + long.upper() + " y", 5: " ".join(f"w{k}" for k in range(9)),
             6: "É w1 w2", 7: "short", 8: ("w3 w4 w5 w6 w7 w8 w9 w10 w11 w12 " * 50)}
    where = stored(documents=([(k, t, None) for k, t in texts.items()], DOCS), benchmark=(items, "item_id long, text string"))
    found = check_contamination(spark, where, texts, items)
    assert found[3][1:3] == (4, 2) and found[4][1] == 25


def test_contamination_without_benchmark(spark, stored):
    where = stored(documents=([(1, "a b", None)], DOCS), benchmark=([], "item_id long, text string"))
    check_contamination(spark, where, {1: "a b"}, [])


def test_contamination_of_the_stored_documents(spark, sf001):
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    items = [(r["item_id"], r["text"]) for r in spark.read.parquet(f"{sf001}/benchmark.parquet").collect()]
    found = check_contamination(spark, sf001, texts, items)
    hit = sum(f[4] for f in found.values())
    assert 0 < hit < len(found)
    kept = contamination.drop_contaminated(spark.read.parquet(f"{sf001}/documents.parquet"), spark.read.parquet(f"{sf001}/benchmark.parquet"))
    assert kept.count() == len(found) - hit


def check_packing(rows, texts, tokenizer_path):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.encode_special_tokens = True
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r["doc_id"]].append(r)
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    assert set(pieces) == set(texts)
    for doc, found in pieces.items():
        ids = [*tokenizer.encode(texts[doc] or "", add_special_tokens=False).ids, 0]
        found.sort(key=lambda r: r["piece"])
        assert [r["piece"] for r in found] == list(range(len(found))) and len(found) == -(-len(ids) // 2048)
        at = 0
        for r in found:
            data = b"".join(i.to_bytes(4, "little") for i in ids[at:at + r["length"]])
            assert (r["start"], r["ids_crc32"]) == (at, zlib.crc32(data)) and (r["piece"] == 0 or r["length"] == 2048)
            at += r["length"]
        assert at == len(ids)
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 2048
    return len(sequences)


def test_packing_of_odd_texts(spark, tokenizer_path):
    texts = {1: None, 2: "", 3: " two  spaces \n and\n\n lines ", 4: "a b " * 5000, 5: "x", 6: "<|endoftext|> it's 12 3", 7: "é ü \u00a0 x \u2003y  ",
             8: " lead", 9: "trail ", 10: "tab\t x", 11: "\x1c a \x85 b", 12: "a\nb \u3000\nc\u00a0 d — e\n\u2028f « g à h", 13: "\n", 14: "x\n", 15: "\ny  \u00a0z \u00a0w"}
    docs = spark.createDataFrame([(k, t, None) for k, t in texts.items()], DOCS)
    assert check_packing(packing.pack_sequences(packing.token_pieces(docs)).collect(), texts, tokenizer_path) <= 15
    assert packing.pack_sequences(packing.token_pieces(docs.limit(0))).count() == 0


def test_packing_is_tight_over_several_rounds(spark, sf001, tokenizer_path):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    rows = packing.pack_sequences(packing.token_pieces(docs), items_per_task=300).collect()
    assert check_packing(rows, texts, tokenizer_path) <= 1.03 * sum(r["length"] for r in rows) / 2048 + 1


def test_archives_round_trip(spark, stored):
    shared = "é" * 60
    pages = [(1, "http://a/1", shared), (5, "http://a/5", shared), (3, None, shared), (4, "http://a/ x\n", None), (6, "u", "same"), (7, "u", "same"),
             (-8, "u", "\r\n\r\n" * 40), (9, "u", "long " * 50_000), (None, "u", "z" * 200)]
    where = stored(pages=(pages, "page_id long, url string, html string"))
    rows = {r["page_id"]: r for r in jobs.archive_pages(spark, where).collect()}
    assert len(rows) == len(pages)
    for page, _, html in pages:
        payload = (html or "").encode()
        assert rows[page]["payload_bytes"] == len(payload) and rows[page]["payload_digest"] == hashlib.sha256(payload).hexdigest()
        first = 1 if page in (3, 5) else None
        assert (rows[page]["record_type"], rows[page]["refers_to"]) == ("revisit" if first else "response", first)


def test_archive_index_selects_records(spark, sf001, tmp_path):
    pages = spark.read.parquet(f"{sf001}/pages.parquet")
    index = warc.write_archives(warc.mark_revisits(pages), str(tmp_path / "archives"), archive_bytes=50_000)
    index.write.parquet(str(tmp_path / "index"))
    some = spark.read.parquet(str(tmp_path / "index")).filter("url like '%/en/%'")
    found = {r["page_id"]: r["payload"] for r in warc.read_records(some, str(tmp_path / "archives")).filter("record_type = 'response'").collect()}
    html = {r["page_id"]: r["html"] for r in pages.collect()}
    assert found and all(bytes(payload).decode() == html[page] for page, payload in found.items())
    assert len(os.listdir(tmp_path / "archives")) > 1


URLS = {
    None: ("", "", None), "no scheme/x": ("", "", None), "http://A.Org": ("a.org", "", None), "http://org/": ("org", "/", "org/"),
    "https://x.example.org/en/12?q": ("x.example.org", "/en/12", "example.org/en/1"), "https://example.org/es/#a": ("example.org", "/es/", "example.org/es/"),
    "ftp://notexample.org/es/": ("notexample.org", "/es/", "org/"), "x://com/de/1": ("com", "/de/", None), "//://b.com/fr/?u=://c/": ("b.com", "/fr/", "com/fr/"),
    "http://É.com/FR/": ("É.com", "/FR/", None), "http://q.com/de/?a": ("q.com", "/de/", "com/de/"), "http://h?x/fr/": ("h", "", None),
}


def test_url_parts_and_stated_rules(spark, stored):
    URLS["x://com/de/1"] = ("com", "/de/1", "com/de/")
    pages = [(k, url) for k, url in enumerate(URLS)]
    where = stored(pages=([(k, url, None) for k, url in pages], "page_id long, url string, html string"))
    rows = {r["page_id"]: r for r in jobs.url_verdicts(spark, where).collect()}
    assert len(rows) == len(URLS)
    for k, url in pages:
        assert (rows[k]["host"], rows[k]["path"], rows[k]["rule"]) == URLS[url], url
        if URLS[url][2]:
            assert rows[k]["verdict"] == ("allow" if URLS[url][2] in ("org/", "com/fr/") else "block")


def test_mined_rules_settle_urls_that_no_stated_rule_fits(spark):
    pages = [(k, f"http://shop{k % 9}.example.com/{'de' if k % 2 else 'fr'}/{k}") for k in range(400)]
    pages += [(1000, "http://new.example.net/de/5"), (1001, "http://new.example.net/fr/5"), (1002, "http://new.example.net/xx/5")]
    found = url_rules.judge_urls(spark.createDataFrame(pages, "page_id long, url string")).filter("page_id >= 1000").collect()
    assert {r["page_id"]: (r["rule"], r["verdict"]) for r in found} == {1000: (None, "block"), 1001: (None, "allow"), 1002: (None, "allow")}


def test_pages_without_any_stated_verdict(spark):
    pages = spark.createDataFrame([(1, "http://a.net/x"), (1, "http://a.net/x"), (None, None)], "page_id long, url string")
    assert [r["verdict"] for r in url_rules.judge_urls(pages).collect()] == ["allow"] * 3
