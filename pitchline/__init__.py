"""pitchline: live football scores as Spark jobs.

Flattens raw JSON score feeds into typed match records, carries them as Avro messages over keyed
topics, quarantines records that break the record or table rules, keeps a current-state table
through last-write-wins upserts, enriches each match with its status and league and venue
statistics, and publishes the result to Parquet and catalog tables.
"""
