"""An embedded, in-memory Derby database for tests. It ships with Spark and opens no port."""

import uuid


def create_database(spark, tables):
    """Create a database, write the given DataFrames to it as tables and return its JDBC URL."""
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    url = f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
    for name, df in tables.items():
        df.toDF(*map(str.upper, df.columns)).write.jdbc(url, name)
    return url
