"""Reading the claims feed and its dimensions."""
