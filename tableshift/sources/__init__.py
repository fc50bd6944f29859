"""Table I/O: schema-enforced reads, writes and publishing."""
