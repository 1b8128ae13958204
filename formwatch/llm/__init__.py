"""Jobs that prepare text for language-model training: fingerprints, scans, deduplication,
mixing, quality filtering, tokenization and web archives.  Nothing else in the package
imports this one."""
