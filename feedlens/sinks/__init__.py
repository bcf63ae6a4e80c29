"""Output tables: the day-partitioned report table and the keyed delivery outbox."""
