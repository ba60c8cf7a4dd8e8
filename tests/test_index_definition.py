import json

from marquee import jobs
from marquee.operators.people import person_filmographies
from marquee.schema import DOCUMENT_SCHEMA
from marquee.sinks.index_definition import field_coverage, index_definition


def test_definition_is_strict_and_names_its_filters():
    definition = json.loads(index_definition())
    mapping = definition["mappings"]
    assert mapping["dynamic"] == mapping["properties"]["actors"]["dynamic"] == "strict"
    analysis = definition["settings"]["analysis"]
    chain = analysis["analyzer"]["ru_en"]["filter"]
    assert len(chain) == 6 and set(chain) - {"lowercase"} == set(analysis["filter"])


def test_coverage_counts_documents_with_a_value(spark):
    # Made-up documents: arrays of nulls and missing names are no values, empty text is one.
    docs = spark.createDataFrame([
        ("a", 1.0, [None], "", None, ["d"], None, None, [(None, None)], [("p", None)]),
        ("b", None, ["g", None], None, None, [], None, None, [None], []),
    ], DOCUMENT_SCHEMA)
    got = {r["field"]: (r["type"], r["analyzer"], r["documents"]) for r in field_coverage(docs, index_definition()).collect()}
    text = ("text", "ru_en")
    assert got == {
        "id": ("keyword", None, 2), "imdb_rating": ("float", None, 1), "genre": ("keyword", None, 1), "title": (*text, 1),
        "title.raw": ("keyword", None, 1), "description": (*text, 0), "director": (*text, 1), "actors_names": (*text, 0),
        "writers_names": (*text, 0), "actors": ("nested", None, 1), "actors.id": ("keyword", None, 0), "actors.name": (*text, 0),
        "writers": ("nested", None, 1), "writers.id": ("keyword", None, 1), "writers.name": (*text, 0)}


def test_filmographies_equal_brute_force(spark, sf001):
    catalog = jobs._catalog(spark, sf001)
    people = {r["id"]: r["full_name"] for r in catalog.person.collect()}
    films = {r["id"]: (r["title"], r["rating"]) for r in catalog.film_work.collect()}
    roles = {}
    for r in catalog.person_film_work.collect():
        if r["person_id"] in people and r["film_work_id"] in films:
            roles.setdefault((r["person_id"], r["film_work_id"]), set()).add(r["role"])
    wanted = {(p, f): (people[p], *films[f], sorted(x, key=lambda v: (v is None, v or ""))) for (p, f), x in roles.items()}
    got = person_filmographies(catalog).collect()
    assert len(got) == len(wanted)
    assert {(r["person_id"], r["film_work_id"]): (r["full_name"], r["title"], r["imdb_rating"], r["roles"]) for r in got} == wanted
