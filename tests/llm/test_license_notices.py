"""Labels of licence notices in small made-up texts."""

from quakeframe.llm import licenses


def test_labels_do_not_depend_on_other_texts(spark):
    # Made-up notices, alone and beside many texts that make their words frequent.
    notices = {
        "MIT License": "mit", "see the file: MIT License, 2020": "mit", "CC BY-NC 4.0": "cc-by,cc-by-nc",
        "cc-by-sa": "cc-by,cc-by-sa", "free of charge": "", "the license of mit": "", "Apache License": "apache-2.0",
        "It is in the public domain.": "public-domain", "released under the MIT license": "mit"}
    common = ["MIT License", "komm mit uns", "4 0 by nc cc", "apache public domain license"] * 50
    for others in ([], common):
        docs = spark.createDataFrame([*enumerate(notices), *[(-1, t) for t in others]], "doc_id long, text string")
        found = {r["doc_id"]: r for r in licenses.scan_licenses(docs).where("doc_id >= 0").collect()}
        assert [found[i]["labels"] for i in range(len(notices))] == list(notices.values())
        assert found[8]["score"] == 1


def test_long_notices_need_their_rare_words_in_place(spark, monkeypatch):
    # Made-up sentences: a whole notice, one with a changed word, and its key phrase in another sentence.
    notice = "Redistribution and use in source and binary forms, with or without modification, are permitted"
    texts = [notice, notice.replace("without", "w/o"), "We keep source and binary forms apart.", "forms source and binary redistribution"]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")

    def labels():
        return [r["labels"] for r in licenses.scan_licenses(docs).orderBy("doc_id").collect()]

    assert labels() == ["bsd", "bsd", "", ""]
    monkeypatch.setattr(licenses, "WORDS_IN_PLACE", 0)
    monkeypatch.setattr(licenses, "rare_words", lambda notices: [[(i, w) for i, w in enumerate(n.split())] for _, n, _ in notices])
    assert labels() == ["bsd", "bsd", "bsd", ""]
