"""Complete jobs that read from input paths and write to output paths, as run by the CLI."""
