"""Writers: dated report exports, date-keyed refreshes and keyed bulk loads."""
