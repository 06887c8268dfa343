"""Entity resolution. Names are the only key in the raw files, but entities can share a name or have several."""
