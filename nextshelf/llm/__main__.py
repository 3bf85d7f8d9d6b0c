from nextshelf.llm.cli import main

main()
