"""Column expressions shared by the operators: status labels, kickoff parsing, length limits,
text decoding and bounded broadcasts."""
