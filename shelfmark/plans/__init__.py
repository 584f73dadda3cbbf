"""End-to-end jobs that read and write directories: loading, publishing, the dashboard and exports."""
