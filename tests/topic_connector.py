"""A small message topic for tests, as a Python data source with a commit of its own.

Tasks write their messages to files; only the files that a finished write names in its commit are part of the topic.
"""

import json
import os
import sys
import uuid

from pyspark.sql import SparkSession


def connector():
    """The data source class; it is made in a function, so that it is sent to tasks by value."""
    from dataclasses import dataclass

    from pyspark import TaskContext
    from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceWriter, WriterCommitMessage

    @dataclass
    class Written(WriterCommitMessage):
        file: str

    class Writer(DataSourceWriter):
        def __init__(self, options):
            self.options, self.folder = options, options["folder"]

        def write(self, rows):
            name = uuid.uuid4().hex
            with open(f"{self.folder}/{name}.messages", "w") as f:
                f.writelines(bytes(r.value).hex() + "\n" for r in rows)
            if self.options.get("failFirstAttempt") == "yes" and TaskContext.get().attemptNumber() == 0:
                raise RuntimeError("made up for the test: the task is lost after it has written")
            return Written(name)

        def commit(self, messages):
            with open(f"{self.folder}/{uuid.uuid4().hex}.commit", "w") as f:
                json.dump({"files": [m.file for m in messages], "options": dict(self.options)}, f)

    class Reader(DataSourceReader):
        def __init__(self, options):
            self.folder = options["folder"]

        def read(self, partition):
            for name in os.listdir(self.folder):
                if name.endswith(".commit"):
                    for part in json.load(open(f"{self.folder}/{name}"))["files"]:
                        yield from ((bytes.fromhex(line),) for line in open(f"{self.folder}/{part}.messages"))

    class Topic(DataSource):
        @classmethod
        def name(cls):
            return "test_topic"

        def schema(self):
            return "value binary"

        def reader(self, schema):
            return Reader(self.options)

        def writer(self, schema, overwrite):
            return Writer(self.options)

    return Topic


def publish_with_lost_tasks(folder: str) -> None:
    """Publish ten messages in a session that tries tasks again; every first attempt is lost."""
    from tickline.sources import sinks

    spark = SparkSession.builder.master("local[2,3]").config("spark.ui.enabled", "false").getOrCreate()
    spark.dataSource.register(connector())
    messages = spark.range(10).selectExpr("encode(concat('message ', id), 'UTF-8') AS value").repartition(3)
    sinks.publish_quotes(messages, "test_topic", folder=folder, failFirstAttempt="yes")


if __name__ == "__main__":
    publish_with_lost_tasks(sys.argv[1])
