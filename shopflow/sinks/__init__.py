"""Writers: topics, the daily archive and the daily active device table."""
