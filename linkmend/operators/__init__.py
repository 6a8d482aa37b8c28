"""DataFrame -> DataFrame operators. Table arguments are DataFrames; nothing is collected."""
