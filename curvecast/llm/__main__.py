from curvecast.llm.cli import main

main()
