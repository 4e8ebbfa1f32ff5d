"""Writers: versioned tables with an atomic manifest, layouts for fast reads, mirrors."""
