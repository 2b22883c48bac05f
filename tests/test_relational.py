"""JDBC round trip through an embedded, in-memory Derby database (no server)."""

import os
import uuid

from viatico.plans import staging
from viatico.sources import landing
from viatico.sources.relational import relational_replace, relational_scan

DRIVER = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def test_sheet_round_trip_with_partitioned_read(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    rows = staging.aging_sheet(landing.aging_cells(spark, data_dir)).rows
    url = f"jdbc:derby:memory:viatico_{uuid.uuid4().hex[:8]};create=true"
    relational_replace(rows, url, "ENVEJECIMIENTO", DRIVER)
    back = relational_scan(spark, url, "ENVEJECIMIENTO", columns=["id_pais", "nombre_pais", "tasa_de_envejecimiento"],
                           predicate="tasa_de_envejecimiento IS NOT NULL", partition_column="id_pais",
                           bounds=(1, 400), num_partitions=4, properties=DRIVER)
    assert back.rdd.getNumPartitions() == 4
    expected = rows.where("tasa_de_envejecimiento IS NOT NULL").select("id_pais", "nombre_pais", "tasa_de_envejecimiento")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, expected.collect()))
    assert "PushedFilters: [*IsNotNull(tasa_de_envejecimiento)]" in back._jdf.queryExecution().executedPlan().toString()
