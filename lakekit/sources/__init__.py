"""Data sources for the lake: uploads, directories, existing files in storage, and stored tables."""
