from wardline.llm.cli import main

main()
