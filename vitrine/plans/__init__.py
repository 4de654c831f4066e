"""Jobs: each reads the tables of one folder and returns (and, where asked, writes) a result."""
