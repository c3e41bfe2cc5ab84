import re

from dugout.llm import licenses

TEXTS = [
    "Released under the MIT License. Released UNDER  the-mit license", "Apache License, Version 2.0", "CC BY-NC 4.0 cc by", None, "", "the",
    "apache license version two", "x " * 5000 + "Licensed under the GNU General Public License, version 3.",
    "Permission is hereby granted, free of charge, to any other person obtaining a copy of this software and associated documentation files",
]


def brute(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    at = [(i, label) for phrase, label in licenses.PHRASES.items() for i in range(len(words))
          if words[i:i + len(phrase.split())] == phrase.split()]
    return (len(words), len(at), min((i for i, _ in at), default=None), max((i for i, _ in at), default=None),
            ",".join(sorted({label for _, label in at})))


def test_proving_phrases_match_brute_force(frame):
    rows = frame([*enumerate(TEXTS), (0, TEXTS[0])], "doc_id long, text string")
    got = licenses.scan_licenses(rows).collect()
    assert sorted((r.doc_id, r.n_words, r.n_base, r.first_word or -1, r.last_word or -1, r.base_labels) for r in got) == sorted(
        (i, n, b, first or -1, last or -1, labels)
        for i, (n, b, first, last, labels) in ((i, brute(t)) for i, t in [*enumerate(TEXTS), (0, TEXTS[0])]))


def test_notices_are_found_with_a_word_changed(frame):
    got = {r.doc_id: r for r in licenses.scan_licenses(frame(list(enumerate(TEXTS)), "doc_id long, text string"), coverage=0.8).collect()}
    assert got[7].labels == "gpl-3" and got[8].labels == "mit" and got[8].base_labels == ""
    assert got[3].labels == "" and got[3].score == 0 and got[0].score == 1
    assert licenses.scan_licenses(frame([], "doc_id long, text string")).count() == 0


def test_notices_are_found_with_any_one_word_changed_or_added(frame):
    rows, wanted = [], []
    for notice, label in licenses.NOTICES.items():
        words = notice.split()
        needed = {w for part in licenses.REQUIRED.get(label, ()) for w in part.split()}
        for i, word in enumerate(words if len(words) > 5 else []):
            rows.append("so " + " ".join([*words[:i], "zzz", *words[i + 1:]]) + " so")
            wanted.append("" if word in needed else label)
        for i in range(1, len(words) - 2):
            if len(words) > 5 and not needed & {words[i - 1], words[i]}:
                rows.append("so " + " ".join([*words[:i], "zzz", *words[i:]]) + " so")
                wanted.append(label)
    got = {r.doc_id: r.labels for r in licenses.scan_licenses(frame(list(enumerate(rows)), "doc_id long, text string")).collect()}
    assert [(rows[i], got[i]) for i in range(len(rows))] == list(zip(rows, wanted))


def test_related_licenses_are_told_apart(frame):
    texts = {
        "Licensed under the GNU General Public License, version 2, section 3": "gpl-2",
        "Licensed under the GNU Lesser General Public License version 3": "lgpl",
        "Licensed under the GNU Affero General Public License version 3": "",
        "Licensed under a Creative Commons Attribution-NonCommercial 4.0 International License": "cc-by-nc",
        "Licensed under a Creative Commons Attribution-ShareAlike 4.0 International License": "",
        "subject to the terms of the Mozilla Public License, version 2.0": "mpl-2",
        "GNU Lesser General Public Licence": "lgpl",
        "GNU General Public License": "",
    }
    got = {r.doc_id: r.labels for r in licenses.scan_licenses(frame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert [got[i] for i in range(len(texts))] == list(texts.values())
