import time

from canvass.llm import jobs, language

SCHEMA = "page_id long, url string, html string, host string"


def test_text_model_on_documents_it_has_not_seen(spark, data_root):
    docs = jobs.read(spark, f"{data_root}/sf0.01", "documents").where("length(text) > 40")
    model = language.train(docs.where("doc_id % 2 = 0"), sample_docs=100)
    unseen = docs.where("doc_id % 2 = 1").select("lang", "text").collect()
    right = [model.languages[int(model.likelihood(r["text"]).argmax())] == r["lang"] for r in unseen]
    assert sum(right) / len(right) > 0.95


def test_evidence_decides_where_the_text_is_silent(spark):
    english, german = "the house and the river of the town ", "der Fluss und das Haus in der Stadt "
    docs = spark.createDataFrame(
        [(i, (english if i % 2 else german) * 5, "en" if i % 2 else "de") for i in range(40)], "doc_id long, text string, lang string"
    )
    page = lambda lang, text: f'<html lang="{lang}"><style>p {{}}</style><!-- {english} --><p>{text}</p></html>'
    rows = [(i, f"https://a.beispiel.de/{i}", page("de", german * 3), "x") for i in range(30)]
    rows += [(100 + i, f"http://sample.org/{i}", page("en", english * 3), None) for i in range(30)]
    rows += [(200, "https://a.beispiel.de/x", "<p>1234</p>", ""), (201, "http://sample.org/y", None, ""), (202, None, page("de", ""), "")]
    rows += [(203, "not an address", english * 900, ""), (204, None, None, None), (None, None, page("en", german * 50), ""), (0, rows[0][1], rows[0][2], "x")]
    found = language.identify(spark.createDataFrame(rows, SCHEMA), language.train(docs)).collect()
    assert len(found) == len(rows)
    by_id = {r["page_id"]: r for r in found}
    assert all(by_id[i]["lang"] == "de" for i in [*range(30), 200, 202, None])
    assert all(by_id[i]["lang"] == "en" for i in [*range(100, 130), 201, 203])
    assert by_id[200]["host"] == "a.beispiel.de" and by_id[200]["suffix"] == "de" and by_id[204]["host"] == ""


def test_markup_is_told_from_text():
    shown = lambda html: language.HIDDEN.sub(" ", html).split()
    assert shown('a<p class="x">b</p><!-- c --><SCRIPT>d < e</script >f<style>g') == ["a", "b", "f"]
    assert shown("5 < 6 and <3 <!doctype html>x<br") == ["5", "<", "6", "and", "<3", "x"]


def test_time_grows_with_a_page_of_open_markup():
    for part in ("<!-- ", "<script ", "<a ", "< ", "</style "):
        begun = time.monotonic()
        language.HIDDEN.sub(" ", part * 200_000)
        assert time.monotonic() - begun < 5


def test_empty_tables(spark):
    model = language.train(spark.createDataFrame([], "doc_id long, text string, lang string"))
    assert language.identify(spark.createDataFrame([], SCHEMA), model).count() == 0
