"""Erasing the personal data of deleted accounts from the page-log and change archives.

An account is deleted when the last of its ``user_info`` images, by (partition, offset, position), is a DELETE. Its messages lose
the account id of page events and the personal columns of row images, old values included; ids, amounts and everything else stay,
so counts and order states don't change. Both archives are written anew and switched to together. Messages that can't be read may
hold personal data too: they are set aside in a table of their own, for somebody to look at.

A second run over the new archives finds the same accounts deleted and changes no value.
"""

from __future__ import annotations

from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsegrid.functions import envelope as env
from pulsegrid.functions.nested_json import parse_object, path_text
from pulsegrid.functions.projection import evaluate_once
from pulsegrid.operators.folders import Folders, FolderTables, added
from pulsegrid.sources.topics import MESSAGE_ID

PAGES, CHANGES, UNREADABLE = "page_log", "change_log", "unreadable"
ARCHIVE_SCHEMA = "key string, value string, topic string, partition int, offset long, timestamp timestamp, erased boolean"

PERSONAL_COLUMNS = ("login_name", "nick_name", "name", "phone_num", "email", "birthday", "gender",
                    "consignee", "consignee_tel", "delivery_address", "order_comment", "comment_txt")


def _parsed(messages: DataFrame, has_images: bool) -> DataFrame:
    """Adds the parsed value ``j``, null if unreadable, and the row images ``data`` of a change."""
    df = evaluate_once(messages.withColumn("j", parse_object(F.col("value"))), ["j"])
    return df.withColumn("data", F.try_variant_get("j", "$.data", "array<variant>") if has_images else F.lit(None).cast("array<variant>"))


def _is_account_table() -> Column:
    return F.coalesce(F.lower(path_text(F.col("j"), "$.table")) == "user_info", F.lit(False))


def _owners(image: Column) -> Column:
    """The accounts a row image belongs to: its ``user_id``, and in the accounts' own table its ``id``."""
    return F.array_compact(F.array(path_text(image, "$.user_id"), F.when(_is_account_table(), path_text(image, "$.id"))))


def deleted_accounts(changes: DataFrame) -> DataFrame:
    """The ids (``account``) whose last data change is a DELETE."""
    images = (_parsed(changes, True).where(_is_account_table()).withColumn("op_type", path_text(F.col("j"), "$.type"))
              .where(env.op_code().isNotNull()).select("partition", "offset", "op_type", F.posexplode("data").alias("row_pos", "image")))
    last = images.groupBy(path_text(F.col("image"), "$.id").alias("account")).agg(
        F.max(F.struct("partition", "offset", "row_pos", "op_type")).alias("last"))
    return last.where((F.col("last.op_type") == "DELETE") & F.col("account").isNotNull()).select("account")


def _without(json_object: Column, names: tuple[str, ...]) -> Column:
    """The object with the named fields null; anything but an object stays as it is."""
    fields = F.transform_values(json_object.try_cast("map<string,variant>"), lambda name, value: F.when(~name.isin(*names), value))
    return F.coalesce(F.to_variant_object(fields), json_object)


def _erased_value(accounts: Column) -> Column:
    """The message as JSON text without the personal data of ``accounts``."""
    old = F.try_variant_get("j", "$.old", "array<variant>")
    is_theirs = lambda image: F.coalesce(F.arrays_overlap(_owners(image), accounts), F.lit(False))
    data = F.transform("data", lambda image: F.when(is_theirs(image), _without(image, PERSONAL_COLUMNS)).otherwise(image))
    before = F.transform(old, lambda image, i: F.when(is_theirs(F.get("data", i)), _without(image, PERSONAL_COLUMNS)).otherwise(image))
    is_their_event = F.array_contains(accounts, path_text(F.col("j"), "$.common.uid"))
    return F.to_json(F.transform_values(F.col("j").try_cast("map<string,variant>"), lambda name, value: (
        F.when((name == "common") & is_their_event, _without(value, ("uid",)))
        .when((name == "data") & F.col("data").isNotNull(), F.to_variant_object(data))
        .when((name == "old") & old.isNotNull() & F.col("data").isNotNull(), F.to_variant_object(before))
        .otherwise(value))))


def erase(messages: DataFrame, deleted: DataFrame, has_images: bool) -> DataFrame:
    """Every message, its ``value`` without the data of ``deleted`` accounts, with ``erased`` (null if unreadable).

    Only message ids and accounts meet the deleted accounts. The ids of the messages found then join the archive, where each id
    stands for one message, so an account with most of the rows burdens no single task.
    """
    parsed = _parsed(messages, has_images)
    owners = F.flatten(F.transform("data", _owners))
    accounts = F.array_distinct(F.concat(F.coalesce(owners, F.array().cast("array<string>")), F.array(path_text(F.col("j"), "$.common.uid"))))
    found = (parsed.select(*MESSAGE_ID, F.explode(accounts).alias("account")).join(deleted, "account")
             .groupBy(*MESSAGE_ID).agg(F.collect_set("account").alias("accounts")))
    value = F.when(F.col("accounts").isNull(), F.col("value")).otherwise(_erased_value(F.col("accounts")))
    return parsed.join(found, MESSAGE_ID, "left").select(
        "key", value.alias("value"), *MESSAGE_ID, "timestamp", F.when(F.col("j").isNotNull(), F.col("accounts").isNotNull()).alias("erased"))


def erase_deleted_accounts(tables: FolderTables, pages: DataFrame, changes: DataFrame) -> None:
    """Writes both archives anew, without the data of deleted accounts, and unreadable messages beside them."""
    deleted = deleted_accounts(changes).persist()
    written: dict[str, Folders] = {PAGES: {}, CHANGES: {}, UNREADABLE: {}}
    for name, messages in ((PAGES, pages), (CHANGES, changes)):
        kept_in = F.when(F.col("erased").isNull(), UNREADABLE).otherwise(name)
        staged = tables.stage(erase(messages, deleted, name == CHANGES).withColumn("kept_in", kept_in), "kept_in", together=False)
        for folder, paths in staged.items():
            written[tables.value(folder)][folder] = written[tables.value(folder)].get(folder, []) + paths
    deleted.unpersist()

    def change(manifest: dict[str, Any]) -> None:
        manifest["tables"].update({name: written[name] for name in (PAGES, CHANGES)})
        added(manifest, UNREADABLE, written[UNREADABLE])  # those of earlier runs stay
    tables.commit(change)
