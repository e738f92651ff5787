import random
import re

from vendora.llm.quality_rules import drop_low_quality, host_verdicts, quality


def plain(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    covered = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 8)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    failed = len(words) < 20 or 100 * len(covered) > 30 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(covered), failed)


def test_matches_brute_force(documents):
    rng = random.Random(3)
    texts = [None, "", " \n\t ", "one", "a b\n\na b\n \na b", "é# <b>|", "\x0b x\x0cy\rz  ", "w " * 500,
             "a b c d e f g h a b c d e f g h"]
    for _ in range(60):
        words = rng.choices([f"w{i}é" for i in range(40)] + ["#", "&x"], k=rng.randrange(120))
        if words and rng.random() < 0.6:
            at = rng.randrange(len(words))
            words[at:at] = words[:rng.randrange(30)]
        texts.append("".join(w + rng.choice(["  ", " ", "\n"]) for w in words))
    rows = list(enumerate(texts))
    found = {r.doc_id: tuple(r)[1:7] for r in quality(documents(rows)).collect()}
    assert found == {i: plain(t) for i, t in rows}


def test_host_rates_are_shrunk(spark):
    rows = [("bad", i < 95) for i in range(100)] + [("few", True)] + [
        (f"h{h}", i == 0) for h in range(30) for i in range(50)] + [(None, False)]
    found = {r.host: r for r in host_verdicts(spark.createDataFrame(rows, "host string, failed boolean")).collect()}
    assert found["bad"].host_failed and 0.85 < found["bad"].host_rate < 0.95
    assert 0.02 < found["few"].host_rate < 1
    assert not found["h1"].host_failed and not found[None].host_failed


def test_documents_of_rejected_hosts_go(spark, documents):
    good = " ".join(f"w{i}" for i in range(50))
    docs = documents([(i, good) for i in range(40)]).union(
        documents([(i, "short") for i in range(100, 150)] + [(99, good)], source="junk"))
    kept = drop_low_quality(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(range(40))


def test_empty_table(documents):
    assert quality(documents([])).count() == 0
