"""Run-level reports: outcomes, recurring jobs and cluster utilization."""
