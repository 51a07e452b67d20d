"""Workspaces live in the cluster's shared folder and named ones reopen."""

import uuid

from tierline.plans.workspace import Workspace, shared_folder


def test_workspace_is_inside_the_shared_folder(spark):
    ws = Workspace.create(spark, "test")
    assert ws.location.startswith(shared_folder(spark))
    location = spark.sql(f"DESCRIBE DATABASE `{ws.database}`").where("info_name = 'Location'").first()["info_value"]
    assert ws.location.split(":")[-1] in location


def test_named_workspace_reopens_its_tables(spark):
    name = f"named_{uuid.uuid4().hex[:8]}"
    first = Workspace.named(spark, name)
    spark.range(3).write.saveAsTable(first.table("t"))
    again = Workspace.named(spark, name)
    assert again.location == first.location and spark.table(again.table("t")).count() == 3
