"""Test that fetch expiry does not collect the fetch log to the driver."""

from stopwise.queries import period, realtime
from tests.builders import entity, write_dataset


def test_deleted_fetches_are_not_broadcast(spark, tmp_path, traffic):
    expired_entities = [entity(n, "old", vehicle={}) for n in range(500)]
    recent_entity = entity(500, "new", vehicle={}, fetched_at=period.NOW)
    result = realtime.expire_fetches(
        spark, write_dataset(tmp_path, rt_entities=[*expired_entities, recent_entity])
    )
    assert dict(result.select("entity_id", "last_fetch_id").collect()) == {
        "old": None,
        "new": 500,
    }
    assert traffic.shuffles and not traffic.broadcasts
