"""Convert landed responses to topic messages and stored rows, and republish rows as messages."""
