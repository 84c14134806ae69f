"""Column expressions and size-checked join, spreading and numbering helpers."""
