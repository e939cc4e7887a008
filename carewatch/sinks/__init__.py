"""Writers for the job outputs. Every write is idempotent: rerunning a job or
retrying a failed batch leaves each row stored exactly once."""
