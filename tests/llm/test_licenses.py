import random

from vendora.llm.license_texts import BSD_CONDITIONS, BSD_DISCLAIMER, BSD_NAMES, TEMPLATES
from vendora.llm.licenses import scan_licenses


def test_every_notice_is_found_at_its_place(documents):
    rng = random.Random(8)
    word = lambda: "".join(rng.choices("abcdefé", k=5))
    texts, expected = [], set()
    for i, (name, notice) in enumerate(TEMPLATES * 3):
        before = "".join(word() + " " for _ in range(rng.randrange(40)))
        texts.append(f"{before}({notice}) {word()} {word()}")
        end = len(before) + 1 + len(notice.rstrip("."))
        expected.add((i, name, 1.0, len(before) + 1, end))
    assert {tuple(r) for r in scan_licenses(documents(texts)).collect()} == expected


def test_changed_notices(documents):
    words = TEMPLATES[1][1].split()
    changed = words[:20] + ["really"] + words[20:40] + words[42:60] + ["other"] + words[61:]
    texts = [" ".join(changed), " ".join(words[:30]), "the MIT campus is under the bridge", None, "",
             "All rights reserved. All RIGHTS reserved!", "x " * 100_000 + "Licensed under CC BY-NC 4.0."]
    found = scan_licenses(documents(texts)).collect()
    assert sorted((r.doc_id, r.license) for r in found) == [
        (0, "MIT"), (5, "All-rights-reserved"), (5, "All-rights-reserved"), (6, "CC-BY-NC-4.0")]
    assert 0.9 < next(r.coverage for r in found if r.doc_id == 0) < 1


def test_related_licences_are_told_apart(documents):
    gpl = ("This program is free software; you can redistribute it and/or modify it under the terms of the GNU {}General "
           "Public License as published by the Free Software Foundation; either version {} of the License, or (at your "
           "option) any later version.")
    texts = {
        f"{BSD_CONDITIONS} {BSD_DISCLAIMER}": "BSD-2-Clause",
        f"{BSD_CONDITIONS} * {BSD_NAMES} {BSD_DISCLAIMER}": "BSD-3-Clause",
        gpl.format("", 2): "GPL-2.0", gpl.format("", 3): "GPL-3.0", gpl.format("Affero ", 3): "AGPL-3.0",
        gpl.format("Lesser ", 2.1): "LGPL-2.1", "Licensed under CC BY 4.0": "CC-BY-4.0",
        "Licensed under CC BY-NC 4.0": "CC-BY-NC-4.0", "Licensed under CC BY-SA 3.0": "CC-BY-SA-3.0",
        "This work is licensed under the GNU General Public License, version 2": "GPL-2.0",
        "This work is licensed under the GNU General Public License, version 7": None,
    }
    found = scan_licenses(documents(list(texts))).collect()
    assert sorted((r.doc_id, r.license) for r in found) == [(i, name) for i, name in enumerate(texts.values()) if name]
    ends = {r.doc_id: r.end for r in found}
    assert ends[0] == len(list(texts)[0]) - 1


def test_whole_text_with_changes(documents):
    words = dict(TEMPLATES)["GPL-3.0"].split()
    changed = words[:900] + ["page", "2", "of", "12"] + words[900:2000] + words[2010:]
    found = scan_licenses(documents([" ".join(changed)])).collect()
    assert [r.license for r in found] == ["GPL-3.0"] and 0.99 < found[0].coverage < 1


def test_empty_table(documents):
    assert scan_licenses(documents([])).count() == 0
