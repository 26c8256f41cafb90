"""Writers: versioned file tables, relational tables, and the columnar, wide-column and document stores."""
