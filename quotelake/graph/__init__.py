"""Graph traversal jobs over markets and venue aliases."""
