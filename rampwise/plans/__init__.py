"""End-to-end jobs that write to an output folder. Rerunning a job overwrites its own outputs."""
