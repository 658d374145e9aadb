"""Jobs without SQL, checked by round trips and by agreeing forms."""

import json

from streamwright.operators.records import CAR_COLUMNS
from streamwright.plans import cars, socket_text


def _cars_by_name(spark, folder):
    out = {}
    for r in cars.valid_cars(spark, folder).collect():
        out.setdefault(r.Name, []).append({c: r[c] for c in CAR_COLUMNS if r[c] is not None})
    return out


def _same_multiset(messages, expected):
    got = {}
    for key, value in messages:
        got.setdefault(key, []).append(json.loads(value))
    assert _canon(got) == _canon(expected)


def _canon(d):
    return {k: sorted(json.dumps(x, sort_keys=True) for x in v) for k, v in d.items()}


def test_car_json_messages_parse_back_to_the_cars(spark, sf001):
    msgs = [(r.key, r.value) for r in cars.car_json_to_topic(spark, sf001).collect()]
    _same_multiset(msgs, _cars_by_name(spark, sf001))


def test_car_subset_messages_hold_name_horsepower_and_origin(spark, sf001):
    msgs = [(r.key, r.value) for r in cars.car_subset_json_to_topic(spark, sf001).collect()]
    full = _cars_by_name(spark, sf001)
    subset = {k: [{f: c[f] for f in ("Name", "Horsepower", "Origin") if f in c} for c in v] for k, v in full.items()}
    _same_multiset(msgs, subset)


def test_complete_and_update_modes_reach_the_same_counts(spark, sf001):
    rows = socket_text.running_count_modes(spark, sf001).collect()
    complete = {r.name: r.name_count for r in rows if r.output_mode == "complete"}
    update = {r.name: r.name_count for r in rows if r.output_mode == "update"}
    assert complete == update and len(complete) > 0
