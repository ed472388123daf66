"""End-to-end workflows for any dataset. Each entry point takes its input, settings and folders as arguments."""
